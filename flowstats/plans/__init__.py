"""End-to-end analyses: each is one lazy plan over all requested steps."""

from flowstats.plans.anova import anova_sweep, pooled_user_anova, step_user_anova, user_anova
from flowstats.plans.trend import duration_trend, periods_before, trend_by_period, trend_sweep

__all__ = [
    "anova_sweep", "duration_trend", "periods_before", "pooled_user_anova", "step_user_anova", "trend_by_period",
    "trend_sweep", "user_anova",
]

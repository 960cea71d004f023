"""flowstats: statistics over workflow execution logs, as Spark DataFrame plans.

A state log records each visit of a workflow instance to a state, who handled
it and how long it took.  flowstats cleans the log, removes outliers, tests
whether users differ on a step (one-way ANOVA) and whether a step is getting
slower or faster (a linear trend with a t-test), and writes the results.
Every analysis is a lazy DataFrame transformation covering all steps and
periods in one distributed plan.

The main entry points are re-exported here; the operators they are built
from live in :mod:`flowstats.operators`.
"""

from flowstats.plans.anova import anova_sweep, pooled_user_anova, step_user_anova, user_anova, user_effects
from flowstats.plans.trend import duration_trend, periods_before, trend_by_period, trend_sweep
from flowstats.sources.state_log import read_state_log

__version__ = "0.1.0"

__all__ = [
    "anova_sweep",
    "duration_trend",
    "periods_before",
    "pooled_user_anova",
    "read_state_log",
    "step_user_anova",
    "trend_by_period",
    "trend_sweep",
    "user_anova",
    "user_effects",
]

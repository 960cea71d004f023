"""Table-level operators: each takes DataFrames and returns a lazy DataFrame."""

from flowstats.operators.anova import (
    anova_sums,
    anova_totals,
    between_group_variance,
    category_stats,
    one_way_anova,
    within_group_variance,
)
from flowstats.operators.eligibility import (
    eligible_steps,
    eligible_users,
    keep_eligible_steps,
    keep_eligible_users,
    user_step_profile,
)
from flowstats.operators.outliers import (
    iqr_fences,
    outlier_rows,
    outlier_summary,
    quartiles,
    remove_outliers,
)
from flowstats.operators.prepare import (
    category_values,
    complete_rows,
    in_date_window,
    order_by_instance,
    positive_duration,
    select_step,
    select_steps,
    with_calendar_columns,
)
from flowstats.operators.regression import (
    ols_fit,
    ols_residuals,
    sequence_fit,
    sequence_index,
    slope_t_statistic,
)
from flowstats.operators.reports import anova_report, trend_report
from flowstats.operators.significance import with_f_significance, with_t_significance

__all__ = [
    "anova_report", "anova_sums", "anova_totals", "between_group_variance", "category_stats",
    "category_values", "complete_rows", "eligible_steps", "eligible_users", "in_date_window",
    "iqr_fences", "keep_eligible_steps", "keep_eligible_users", "ols_fit", "ols_residuals",
    "one_way_anova", "order_by_instance", "outlier_rows", "outlier_summary", "positive_duration",
    "quartiles", "remove_outliers", "select_step", "select_steps", "sequence_fit", "sequence_index",
    "slope_t_statistic", "trend_report", "user_step_profile", "with_calendar_columns",
    "with_f_significance", "with_t_significance", "within_group_variance",
]

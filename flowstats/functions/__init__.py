"""Column-level expressions: distribution tails and calendar arithmetic."""

from flowstats.functions.calendar import (
    add_months,
    day_window_ms,
    interval_label,
    local_date,
    local_hour,
    local_wall_clock,
    midnight_ms,
    midnight_ms_col,
    starts_within,
)
from flowstats.functions.distributions import f_upper_tail, regularized_beta, t_two_sided

__all__ = [
    "add_months",
    "day_window_ms",
    "f_upper_tail",
    "interval_label",
    "local_date",
    "local_hour",
    "local_wall_clock",
    "midnight_ms",
    "midnight_ms_col",
    "regularized_beta",
    "starts_within",
    "t_two_sided",
]

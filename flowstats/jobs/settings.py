"""The standard run configuration of the packaged jobs.

The jobs in :mod:`flowstats.jobs` read a folder of Parquet tables
(``state_log``, ``worklist``, ``periods``, ``category_samples``,
``trend_points``) and apply these settings; pass another ``RunSettings`` to
change them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from flowstats.functions.calendar import add_months


@dataclass(frozen=True)
class RunSettings:
    # Last day of every analysis window.
    as_of: _dt.date = _dt.date(2025, 10, 30)
    # Calendar months of the user-ANOVA window.
    anova_months: int = 3
    # Calendar months of the single trend window used by the gate and numbering views.
    trend_months: int = 1
    # The step examined by the single-step analyses.
    step: tuple[int, int] = (556, 22)
    # The period examined by the single-period trend.
    period: str = "Last1Month"
    # The periods the trend jobs run (the others in the periods table stay unused).
    active_periods: tuple[str, ...] = ("Last1Month", "Last3Months")
    anova_measure: str = "working_duration"
    trend_measure: str = "state_duration"
    anova_measures: tuple[str, ...] = ("working_duration", "state_duration")
    trend_measures: tuple[str, ...] = ("state_duration", "working_duration", "pool_duration", "inbox_duration")
    alpha: float = 0.05
    tz: str = "UTC"
    # Rank error of the approximate quartiles.
    approx_error: float = 0.05
    # Optional fixed run time for the computed_at column.
    computed_at: str | None = field(default=None)

    @property
    def anova_window(self) -> tuple[_dt.date, _dt.date]:
        return add_months(self.as_of, -self.anova_months), self.as_of

    @property
    def trend_window(self) -> tuple[_dt.date, _dt.date]:
        return add_months(self.as_of, -self.trend_months), self.as_of


STANDARD = RunSettings()

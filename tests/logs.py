"""Building small state logs for tests.

Every row here is invented for the tests: step ids, user codes and times are
made up, chosen only to sit on the boundaries under test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowstats.schema import LOG_COLUMNS, LOG_SCHEMA

DAY_MS = 86_400_000
# 2025-08-15 00:00 UTC, inside the standard ANOVA window.
IN_WINDOW_MS = 1_755_216_000_000
# 2025-05-01 00:00 UTC, before it.
BEFORE_WINDOW_MS = 1_746_057_600_000


def visit(flow_id=1, state_id=1, user_code="AB1234", working=10, state=None, start=IN_WINDOW_MS,
          instance=1, pool=0, inbox=0, action=0, end=None) -> dict:
    if state is None:
        state = sum(v for v in (working, pool, inbox) if v is not None)
    end = None if start is None else (start + 1000 * max(state, 0) if end is None else end)
    return {
        "flow_id": flow_id, "state_id": state_id, "user_code": user_code, "action_id": action,
        "instance_run_id": instance, "state_duration": state, "working_duration": working,
        "pool_duration": pool, "inbox_duration": inbox, "state_start_ms": start, "state_end_ms": end,
        "instance_start_ms": start, "instance_end_ms": end,
    }


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows], LOG_SCHEMA)

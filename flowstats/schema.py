"""Column names and types shared across the library.

A *step* is a (flow_id, state_id) pair.  The state log holds one row per visit
of a workflow instance to a state; the thirteen analysis columns below are the
ones every analysis reads.  ``loaded_at`` records when a row reached the log and
is used only by ingestion.
"""

from __future__ import annotations

from pyspark.sql import types as T

STEP = ["flow_id", "state_id"]

# The thirteen analysis columns of the state log, in their canonical order.
LOG_FIELDS = [
    ("flow_id", T.IntegerType()),
    ("state_id", T.IntegerType()),
    ("user_code", T.StringType()),
    ("action_id", T.IntegerType()),
    ("instance_run_id", T.LongType()),
    ("state_duration", T.LongType()),
    ("working_duration", T.LongType()),
    ("pool_duration", T.LongType()),
    ("inbox_duration", T.LongType()),
    ("state_start_ms", T.LongType()),
    ("state_end_ms", T.LongType()),
    ("instance_start_ms", T.LongType()),
    ("instance_end_ms", T.LongType()),
]
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# The raw delivery schema: the analysis columns plus the arrival time.
RAW_LOG_SCHEMA = T.StructType(
    LOG_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)
RAW_LOG_COLUMNS = LOG_COLUMNS + ["loaded_at"]

DURATIONS = ["state_duration", "working_duration", "pool_duration", "inbox_duration"]

# Required columns of the two completeness profiles.
ANOVA_REQUIRED = ["instance_run_id", "working_duration", "state_duration"]
FULL_REQUIRED = [
    "instance_run_id",
    "state_duration",
    "working_duration",
    "pool_duration",
    "inbox_duration",
    "state_start_ms",
    "state_end_ms",
]

# The ANOVA results record.
ANOVA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.IntegerType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("user_code", T.StringType()),
        T.StructField("dependent_variable", T.StringType()),
        T.StructField("independent_variable", T.StringType()),
        T.StructField("df_between", T.DoubleType()),
        T.StructField("df_within", T.DoubleType()),
        T.StructField("f_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("result", T.StringType()),
        T.StructField("date_interval", T.StringType()),
        T.StructField("computed_at", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
ANOVA_REPORT_COLUMNS = ANOVA_REPORT_SCHEMA.fieldNames()

# The trend results record.
TREND_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.IntegerType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("date_interval", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("significant", T.IntegerType()),
        T.StructField("stable", T.IntegerType()),
        T.StructField("computed_at", T.StringType()),
    ]
)
TREND_REPORT_COLUMNS = TREND_REPORT_SCHEMA.fieldNames()

# Identity of a row in the merged results tables.
ANOVA_RESULT_IDENTITY = ["flow_id", "state_id", "dependent_variable", "date_interval"]
TREND_RESULT_IDENTITY = ["flow_id", "state_id", "period", "measure", "date_interval"]

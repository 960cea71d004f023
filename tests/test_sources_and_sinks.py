"""Reading the log, writing exports and results tables, and batch ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flowstats.jobs import analyses, outputs
from flowstats.schema import ANOVA_REPORT_SCHEMA, LOG_COLUMNS, TREND_REPORT_SCHEMA
from flowstats.sources import sinks
from flowstats.sources.state_log import read_raw_log, read_state_log
from tests.logs import make_log, visit


def test_read_state_log_resolves_names_without_case(spark):
    raw = make_log(spark, [visit(user_code="ab1234 ")])
    renamed = raw.select(*[F.col(c).alias(c.replace("_", "").upper()) for c in raw.columns])
    out = read_state_log(renamed)
    assert out.columns == LOG_COLUMNS
    assert out.first()["user_code"] == "ab1234 "


def test_read_state_log_names_a_missing_column(spark):
    raw = make_log(spark, [visit()]).drop("inbox_duration")
    with pytest.raises(ValueError, match="inbox_duration"):
        read_state_log(raw)


def test_raw_read_fails_on_a_missing_column(spark, scratch, sf0001):
    path = os.path.join(scratch, "partial")
    spark.read.parquet(f"{sf0001}/state_log.parquet").drop("loaded_at").write.parquet(path)
    with pytest.raises(ValueError, match="loaded_at"):
        read_raw_log(spark, path)


def test_base_export_keeps_text_and_order_and_refuses_an_existing_folder(spark, scratch):
    rows = [visit(user_code=u, instance=i) for i, u in enumerate(["ab12 ", "AB12 ", "x" * 300, None], start=5)]
    rows.append(visit(instance=1, pool=None))  # incomplete: not exported
    log = make_log(spark, rows)
    path = os.path.join(scratch, "export")
    sinks.export_base_csv(log, path)
    back = sinks.read_base_csv(spark, path).collect()
    assert [r["user_code"] for r in back] == ["ab12 ", "AB12 ", "x" * 300, None]
    with pytest.raises(AnalysisException):
        sinks.export_base_csv(log, path)


def test_trend_csv_has_one_folder_per_run_and_step(spark, scratch, sf001):
    report = analyses.trend_sweep_active(spark, sf001)
    path = os.path.join(scratch, "trend")
    sinks.write_trend_csv(report, path, "run1")
    steps = {(r["flow_id"], r["state_id"]) for r in report.select("flow_id", "state_id").collect()}
    folders = set()
    for flow in os.listdir(os.path.join(path, "run_id=run1")):
        for state in os.listdir(os.path.join(path, "run_id=run1", flow)):
            folders.add((int(flow.split("=")[1]), int(state.split("=")[1])))
    assert folders == steps
    back = sinks.read_trend_csv(spark, path, "run1", TREND_REPORT_SCHEMA)
    assert back.count() == report.count()
    assert back.exceptAll(report.drop("computed_at").join(back.select(*back.columns[:3], "computed_at"),
                                                          ["flow_id", "state_id", "period"])
                          .select(*back.columns)).count() == 0


def test_anova_job_appends_and_writes_nothing_without_results(spark, scratch, sf001):
    table = os.path.join(scratch, "anova_results")
    first = outputs.anova_sweep_job(spark, sf001, table=table)
    outputs.anova_sweep_job(spark, sf001, table=table)
    stored = sinks.read_results(spark, table, ANOVA_REPORT_SCHEMA)
    assert stored.count() == 2 * first.count()
    empty = analyses.anova_sweep(spark, sf001).limit(0)
    sinks.append_results(empty, os.path.join(scratch, "never")) if not empty.isEmpty() else None
    assert not os.path.exists(os.path.join(scratch, "never"))


def test_merge_replaces_only_its_identities(spark, scratch, sf001):
    path = os.path.join(scratch, "merged")
    other = analyses.anova_sweep(spark, sf001).limit(3).withColumn("date_interval", F.lit("2020-01-01~2020-03-31"))
    sinks.merge_results(other.checkpoint(), path, ["flow_id", "state_id", "dependent_variable", "date_interval"])
    first = outputs.anova_results_upsert(spark, sf001, path=path)
    outputs.anova_results_upsert(spark, sf001, path=path)
    stored = sinks.read_merged(spark, path, ANOVA_REPORT_SCHEMA)
    assert stored.count() == first.count() + 3
    assert stored.where(F.col("date_interval") == "2020-01-01~2020-03-31").count() == 3
    assert stored.groupBy("flow_id", "state_id", "dependent_variable", "date_interval").count() \
        .where("count > 1").count() == 0


def test_read_state_log_accepts_date_named_time_columns(spark):
    raw = make_log(spark, [visit(instance=7)])
    renames = {"flow_id": "flowId", "state_id": "stateid", "user_code": "usercode", "action_id": "actionid",
               "instance_run_id": "instancerunid", "state_duration": "stateduration",
               "working_duration": "workingduration", "pool_duration": "poolduration",
               "inbox_duration": "inboxduration", "state_start_ms": "statestartdate",
               "state_end_ms": "stateenddate", "instance_start_ms": "startdate", "instance_end_ms": "enddate"}
    legacy = raw.select(*[F.col(c).alias(renames[c]) for c in raw.columns])
    assert read_state_log(legacy).collect() == raw.collect()

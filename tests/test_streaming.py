"""Streaming jobs: restarts from the checkpoint, retried batches, late rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowstats.jobs import analyses
from flowstats.jobs import reference_sql as ref
from flowstats.plans.trend import trend_sweep
from flowstats.schema import RAW_LOG_COLUMNS
from flowstats.streaming import ingest, rollups, status, sweeps
from flowstats.streaming.source import log_stream, run
from tests.logs import DAY_MS, IN_WINDOW_MS, make_log, visit
from tests.oracle import assert_same, duck


def _split_by_arrival(src: str, landing: str, parts: int) -> list[str]:
    """Cut a log file into ``parts`` files in arrival (loaded_at) order, kept aside."""
    table = pq.read_table(src).sort_by("loaded_at")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _arrive(files: list[str], inbox: str) -> None:
    """Deliver files in order, each with a later modification time than the one before."""
    for f in files:
        target = os.path.join(inbox, os.path.basename(f))
        shutil.copy(f, target)
        stamp = 1_700_000_000 + int(os.path.basename(f).split("-")[1].split(".")[0]) * 60
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def waves(scratch, sf0001):
    held = os.path.join(scratch, "held")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(held)
    os.makedirs(inbox)
    return _split_by_arrival(f"{sf0001}/state_log.parquet", held, 4), inbox


def test_ingest_restarts_without_loss_or_duplication(spark, scratch, sf0001, waves):
    files, inbox = waves
    paths = [os.path.join(scratch, n) for n in ("log", "quarantine", "ckpt")]
    _arrive(files[:2], inbox)
    run(ingest.start_log_ingest(spark, inbox, *paths, max_files_per_trigger=1))
    _arrive(files[2:], inbox)
    run(ingest.start_log_ingest(spark, inbox, *paths, max_files_per_trigger=1))
    run(ingest.start_log_ingest(spark, inbox, *paths))  # nothing new: no change
    actual = ingest.read_curated(spark, paths[0]).toPandas()
    assert_same(actual, duck(ref.CURATED_LOG, sf0001))


def test_a_retried_batch_leaves_the_same_tables(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/state_log.parquet")
    log, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "quarantine")
    ingest.ingest_batch(raw, 0, log, quarantine)
    ingest.ingest_batch(raw, 0, log, quarantine)
    ingest.ingest_batch(raw, 1, log, quarantine)  # the same files delivered again later
    assert_same(ingest.read_curated(spark, log).toPandas(), duck(ref.CURATED_LOG, sf0001))


def test_ingest_keeps_the_earliest_stamp_whatever_the_file_order(spark, scratch, sf0001, waves):
    files, _ = waves
    log, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "quarantine")
    for batch, file in enumerate(reversed(files)):
        ingest.ingest_batch(spark.read.parquet(file), batch, log, quarantine)
    assert_same(ingest.read_curated(spark, log).toPandas(), duck(ref.CURATED_LOG, sf0001))


def _visits_of_many_days(spark, inbox: str, days: int) -> None:
    """Twenty made-up visits on each day."""
    rows = [visit(start=IN_WINDOW_MS + day * DAY_MS, instance=day * 20 + i) for day in range(days) for i in range(20)]
    make_log(spark, rows).withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")).write.parquet(inbox)


def _files(table: str) -> int:
    return len(glob.glob(f"{table}/**/*.parquet", recursive=True))


def test_ingest_writes_few_files_a_day(spark, scratch):
    inbox, log, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("inbox", "log", "quarantine", "ckpt"))
    _visits_of_many_days(spark, inbox, 40)
    run(ingest.start_log_ingest(spark, inbox, log, quarantine, checkpoint))
    assert ingest.read_curated(spark, log).count() == 800
    assert 40 <= _files(log) < 40 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_instance_status_writes_few_files_a_day(spark, scratch):
    inbox, *tables = (os.path.join(scratch, n) for n in ("inbox", "log", "quarantine", "status", "ckpt"))
    _visits_of_many_days(spark, inbox, 40)
    run(status.start_instance_status(spark, inbox, *tables))
    assert status.read_instance_status(spark, tables[2]).count() == 800
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 40 <= _files(tables[0]) < 40 + tasks and _files(tables[2]) <= tasks


@pytest.mark.parametrize("backwards", [False, True])
def test_instance_status_depends_on_neither_order_nor_retries(spark, scratch, sf0001, waves, backwards):
    files, _ = waves
    log, quarantine, table = (os.path.join(scratch, n) for n in ("log", "quarantine", "status"))
    for batch, file in enumerate(reversed(files) if backwards else files):
        for _ in range(2 if batch == 1 else 1):
            status.update_status(spark.read.parquet(file), batch, log, quarantine, table)
    assert_same(status.read_instance_status(spark, table).toPandas(), duck(ref.INSTANCE_STATUS, sf0001),
                ["flow_id", "instance_run_id"])


def test_running_moments_count_every_delivery_once(spark, scratch, sf0001, waves):
    files, inbox = waves
    table, ckpt = os.path.join(scratch, "moments"), os.path.join(scratch, "ckpt")
    for wave in (files[:1], files[1:3], files[3:]):
        _arrive(wave, inbox)
        run(rollups.start_rollup(rollups.step_user_moments(log_stream(spark, inbox)), table, ckpt, ["flow_id"]))
    actual = spark.read.parquet(table).select("flow_id", "state_id", "user_code", "n", "total", "mean", "var_pop")
    assert_same(actual.toPandas(), duck(ref.STEP_USER_MOMENTS, sf0001), rel=1e-9)


def test_refreshed_anova_equals_the_batch_sweep(spark, scratch, sf0001, waves):
    files, inbox = waves
    worklist = spark.read.parquet(f"{sf0001}/worklist.parquet")
    begin, end = dt.date(2025, 7, 30), dt.date(2025, 10, 30)
    results, ckpt = os.path.join(scratch, "results"), os.path.join(scratch, "ckpt")
    for wave in (files[:2], files[2:]):
        _arrive(wave, inbox)
        run(sweeps.start_anova_refresh(spark, inbox, results, ckpt, worklist, begin, end, max_files_per_trigger=1))
    actual = sweeps.read_anova_results(spark, results).toPandas()
    expected = analyses.anova_sweep(spark, sf0001).toPandas()
    assert_same(actual, expected, ["flow_id", "state_id"])


def test_refreshed_trend_equals_the_batch_sweep(spark, scratch, sf0001, waves):
    files, inbox = waves
    worklist = spark.read.parquet(f"{sf0001}/worklist.parquet")
    periods = spark.read.parquet(f"{sf0001}/periods.parquet")

    def compute(log, steps):
        return trend_sweep(log, periods, steps, period_names=["Last1Month", "Last3Months"])

    store, results, ckpt = (os.path.join(scratch, n) for n in ("store", "results", "ckpt"))
    for wave in (files[:3], files[3:]):
        _arrive(wave, inbox)
        run(sweeps.start_refresh(spark, inbox, store, results, ckpt, worklist, compute, max_files_per_trigger=1))
    actual = sweeps.read_trend_results(spark, results).toPandas()
    assert_same(actual, duck(ref.TREND_SWEEP_ACTIVE, sf0001), ["flow_id", "state_id", "period"],
                rel=1e-6, loose={"p_value": 2e-6})


def test_a_step_that_stops_qualifying_loses_its_row(spark, scratch):
    # Made-up log rows: two users on step (1, 1), then a flood of much longer
    # NULL-user visits that moves both fences to 1000.
    def write(rows, name):
        df = spark.createDataFrame(
            [tuple(r[c] for c in RAW_LOG_COLUMNS[:-1]) + (dt.datetime(2025, 10, 1),) for r in rows],
            ", ".join(f"{c} {t}" for c, t in zip(RAW_LOG_COLUMNS, [
                "int", "int", "string", "int", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint",
                "bigint", "bigint", "bigint", "timestamp_ntz"])))
        df.coalesce(1).write.parquet(os.path.join(scratch, "stage", name))
        (src,) = [f for f in os.listdir(os.path.join(scratch, "stage", name)) if f.endswith(".parquet")]
        shutil.copy(os.path.join(scratch, "stage", name, src), os.path.join(scratch, "inbox", f"{name}.parquet"))

    os.makedirs(os.path.join(scratch, "inbox"))
    first = [visit(user_code=u, working=10 + i % 5, start=IN_WINDOW_MS + i, instance=i)
             for u in ("AA0001", "AA0002") for i in range(31)]
    worklist = spark.createDataFrame([(1, 1)], "flow_id int, state_id int")
    begin, end = dt.date(2025, 7, 30), dt.date(2025, 10, 30)
    store, results, ckpt = (os.path.join(scratch, n) for n in ("store", "results", "ckpt"))

    def refresh():
        run(sweeps.start_anova_refresh(spark, os.path.join(scratch, "inbox"), results, ckpt, worklist, begin, end))
        return sweeps.read_anova_results(spark, results).collect()

    write(first, "a")
    assert len(refresh()) == 1
    write([visit(user_code=None, working=1000, start=IN_WINDOW_MS, instance=100 + i) for i in range(300)], "b")
    assert refresh() == []

"""The command line lists every job and runs one over a folder of tables."""

from __future__ import annotations

import contextlib
import io

from flowstats.__main__ import available_jobs, main


def test_lists_every_job_with_a_description():
    jobs = available_jobs()
    assert {"anova_sweep", "trend_sweep", "base_export_job", "stream_anova_sweep", "user_effects"} <= set(jobs)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    lines = out.getvalue().splitlines()
    assert len(lines) == len(jobs)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_and_writes_its_result(spark, sf0001, scratch):
    target = f"{scratch}/users"
    assert main(["anova_sweep", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() == available_jobs()["anova_sweep"](spark, sf0001).count()

"""Queries over the scheduler's refresh job and run tables, for diagnosing stale summaries."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS, elapsed_micros, instant
from wattledger.operators.groups import top_rows
from wattledger.operators.series import longest_runs, single_row_runs

NUM_SALTS = 64


def find_jobs(
    jobs: DataFrame,
    procedure: str | None = None,
    tables: Collection[str] = (),
    label_like: str | None = None,
) -> DataFrame:
    """Return the jobs that match any of the given filters, or all jobs if none is given.

    `label_like` is a SQL LIKE pattern, so `_` matches any single character.
    """
    conditions = []
    if procedure is not None:
        conditions.append(F.col("proc_name") == procedure)
    if tables:
        conditions.append(F.col("hypertable_name").isin(*tables))
    if label_like is not None:
        conditions.append(F.col("application_name").like(label_like))
    return jobs.filter(reduce(or_, conditions)) if conditions else jobs


def filter_runs_by_jobs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the runs that belong to the given jobs.

    The join is salted to avoid skew from frequent jobs when `jobs` is too large to broadcast.
    """
    salted_jobs = jobs.selectExpr(
        "job_id", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    )
    salted_runs = runs.withColumn("_salt", F.pmod(F.hash("run_id"), NUM_SALTS))
    return salted_runs.join(salted_jobs, ["job_id", "_salt"], "left_semi").select(
        *runs.columns
    )


def get_latest_failures(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent failed runs, treating a null finish time as the most recent."""
    order = [F.desc_nulls_first("finish_time"), F.desc("run_id")]
    ranked_failures = top_rows(runs.filter("NOT succeeded"), [], order, limit)
    return ranked_failures.select(
        "place", "run_id", "job_id", "finish_time", "err_message"
    )


def summarise_job_health(jobs: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Report each job's failure count, longest failure streak, last success and overdue status."""
    run_stats = runs.groupBy("job_id").agg(
        F.expr("count(*) AS runs"),
        F.expr("count_if(NOT succeeded) AS failures"),
        F.expr("max(if(succeeded, finish_time, NULL)) AS last_success"),
    )
    schedule_micros = F.expr("CAST(schedule_seconds AS decimal(20)) * 1000000")
    is_overdue = elapsed_micros("last_success", "now") > schedule_micros
    return (
        jobs.join(run_stats, "job_id", "left")
        .join(_longest_failure_streaks(runs), "job_id", "left")
        .withColumn("now", instant(now))
        .withColumn("too_long_ago", is_overdue)
        .selectExpr(
            "job_id",
            "nvl(runs, 0) AS runs",
            "nvl(failures, 0) AS failures",
            "nvl(streak, 0) AS longest_failure_streak",
            "last_success",
            "last_success IS NULL OR too_long_ago IS TRUE AS overdue",
        )
    )


def _longest_failure_streaks(runs: DataFrame) -> DataFrame:
    # Runs with a null start time sort first and cannot be partitioned by day, so use id ranges.
    block = F.struct(
        UTC_DAYS.period_of("start_time"), F.expr("nvl2(start_time, 0, run_id >> 16)")
    )
    outcomes = single_row_runs(
        runs.filter("succeeded IS NOT NULL"),
        ["job_id"],
        F.struct("start_time", "run_id"),
        F.col("succeeded"),
        block,
    )
    failure_streaks = longest_runs(outcomes, ["job_id"]).filter("NOT state")
    return failure_streaks.groupBy("job_id").agg(F.max("length").alias("streak"))

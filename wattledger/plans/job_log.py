"""Queries on the scheduled refresh jobs and their run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import job_log
from wattledger.operators.inspection import labelled
from wattledger.plans import sql
from wattledger.plans.common import NOW
from wattledger.sources.dataset import load

# Names the scheduler uses for the refresh procedure and the two summary tables.
REFRESH_PROCEDURE = "policy_refresh_continuous_aggregate"
DAILY_SUMMARY = "daily_energy_summary"
MONTHLY_SUMMARY = "monthly_energy_summary"

SEARCHES = {
    "refresh_policy": {"procedure": REFRESH_PROCEDURE},
    "summary_table": {"tables": [DAILY_SUMMARY, MONTHLY_SUMMARY]},
    "monthly": {"tables": [MONTHLY_SUMMARY], "label_like": f"%{MONTHLY_SUMMARY}%"},
}

FIND_REFRESH_JOBS_SQL = f"""
SELECT * FROM (
    SELECT unnest([
        if(proc_name = '{REFRESH_PROCEDURE}', 'refresh_policy', NULL),
        if(hypertable_name IN ('{DAILY_SUMMARY}', '{MONTHLY_SUMMARY}'), 'summary_table', NULL),
        if(hypertable_name = '{MONTHLY_SUMMARY}'
            OR regexp_matches(application_name, '(?s)monthly.energy.summary'), 'monthly', NULL)
    ]) AS search_name, job_id, application_name, proc_name, hypertable_name
    FROM refresh_jobs
) WHERE search_name IS NOT NULL
"""


def find_refresh_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the summary refresh jobs by procedure, by table and by label."""
    jobs = load(spark, data_dir, "refresh_jobs").drop("schedule_seconds")
    matches = (
        (name, job_log.find_jobs(jobs, **criteria))
        for name, criteria in SEARCHES.items()
    )
    return labelled("search_name", matches)


MONTHLY_REFRESH_RUNS_SQL = f"""
SELECT r.* FROM refresh_runs r JOIN refresh_jobs j USING (job_id)
WHERE j.hypertable_name = '{MONTHLY_SUMMARY}'
"""


def monthly_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history of the jobs that target the monthly summary."""
    jobs = job_log.find_jobs(
        load(spark, data_dir, "refresh_jobs"), tables=[MONTHLY_SUMMARY]
    )
    return job_log.filter_runs_by_jobs(load(spark, data_dir, "refresh_runs"), jobs)


LATEST_JOB_ERRORS_SQL = """
SELECT (row_number() OVER (ORDER BY finish_time DESC NULLS FIRST, run_id DESC))::INT AS place,
    run_id, job_id, finish_time, err_message
FROM refresh_runs WHERE NOT succeeded QUALIFY place <= 10
"""


def latest_job_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent failures in the run log."""
    return job_log.get_latest_failures(load(spark, data_dir, "refresh_runs"))


REFRESH_JOB_HEALTH_SQL = f"""
WITH streaks AS (
    SELECT job_id, count(*) AS length FROM (
        SELECT *, count(*) FILTER (succeeded) OVER (
            PARTITION BY job_id ORDER BY start_time NULLS FIRST, run_id
        ) AS successes
        FROM refresh_runs
    ) WHERE NOT succeeded GROUP BY job_id, successes
)
SELECT j.job_id, count(run_id) AS runs, count(*) FILTER (NOT succeeded) AS failures,
    (SELECT coalesce(max(length), 0) FROM streaks s WHERE s.job_id = j.job_id)
        AS longest_failure_streak,
    max(finish_time) FILTER (succeeded) AS last_success,
    last_success IS NULL
        OR coalesce(epoch({sql.NOW}) - epoch(last_success) > schedule_seconds, false) AS overdue
FROM refresh_jobs j LEFT JOIN refresh_runs r ON r.job_id = j.job_id
GROUP BY j.job_id, schedule_seconds
"""


def refresh_job_health(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each job's failure count, longest failure streak, last success and overdue flag."""
    return job_log.summarise_job_health(
        load(spark, data_dir, "refresh_jobs"),
        load(spark, data_dir, "refresh_runs"),
        now,
    )

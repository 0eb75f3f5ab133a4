"""Building, refreshing and auditing the daily and monthly summaries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.periods import (
    LOCAL_ZONE,
    UTC_DAYS,
    UTC_MONTHS,
    Calendar,
    to_local_time,
)
from wattledger.jobs.summaries import StoredSummary
from wattledger.operators import summaries
from wattledger.operators.inspection import labelled
from wattledger.operators.summaries import (
    COUNTER_BOUNDARY_COLUMNS,
    REFRESH_POLICIES,
    READING_ORDER,
    RefreshPolicy,
)
from wattledger.plans import sql
from wattledger.plans.common import (
    BUILT_AT,
    NOW,
    build_summary,
    filter_loaded_before,
    init_summary,
)
from wattledger.schema import READINGS
from wattledger.session import run_in_parallel
from wattledger.sources.dataset import load_readings
from wattledger.sources.landing import read_landing_stream
from wattledger.streaming.replay import replay, replay_into_table
from wattledger.streaming.summaries import start_closed_days, start_summary_stream

DAILY_SUMMARY_BUILD_SQL = sql.summary("day")


def daily_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of first and last counter values per meter and UTC day."""
    return _read_counter_boundaries(
        build_summary(load_readings(spark, data_dir), UTC_DAYS)
    )


MONTHLY_SUMMARY_BUILD_SQL = sql.summary("month")


def monthly_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of first and last counter values per meter and UTC month."""
    return _read_counter_boundaries(
        build_summary(load_readings(spark, data_dir), UTC_MONTHS)
    )


DAILY_SUMMARY_REFRESH_SQL = f"""
{sql.summary("day")} WHERE period BETWEEN '2022-10-28' AND '2024-11-04'
UNION ALL
{sql.summary("day", sql.EARLIER_READINGS)} WHERE period NOT BETWEEN '2022-10-28' AND '2024-11-04'
"""


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    policy: RefreshPolicy = REFRESH_POLICIES["day"],
    built_at: datetime = BUILT_AT,
) -> DataFrame:
    """Build the daily summary as of `built_at`, then refresh it (default: last 740 days)."""
    return _build_and_refresh_summary(
        load_readings(spark, data_dir), UTC_DAYS, built_at, now, policy
    )


MONTHLY_SUMMARY_REFRESH_SQL = f"""
{sql.summary("month")} WHERE period BETWEEN '2024-09-01' AND '2024-10-01'
UNION ALL
{sql.summary("month", sql.EARLIER_READINGS)} WHERE period NOT BETWEEN '2024-09-01' AND '2024-10-01'
"""


def monthly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    policy: RefreshPolicy = REFRESH_POLICIES["month"],
    built_at: datetime = BUILT_AT,
) -> DataFrame:
    """Build the monthly summary as of `built_at`, then refresh it (default: last three months)."""
    return _build_and_refresh_summary(
        load_readings(spark, data_dir), UTC_MONTHS, built_at, now, policy
    )


STALE_SUMMARY_REBUILD_SQL = f"""
SELECT meter_id, grain, max(start) FILTER (stored) AS last_stored, max(start) AS last_source,
    coalesce(last_stored < last_source, true) AS is_stale,
    count(DISTINCT start) FILTER (stored) AS periods_before,
    CASE WHEN is_stale THEN count(DISTINCT start) ELSE periods_before END AS periods_after
FROM (
    SELECT *, timezone('UTC', date_trunc(grain, timezone('UTC', tm))) AS start,
        loaded_at < {sql.BUILT_AT} AS stored
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM meter_readings WHERE tm IS NOT NULL)
)
GROUP BY meter_id, grain
"""


def stale_summary_rebuild(
    spark: SparkSession, data_dir: str, built_at: datetime = BUILT_AT
) -> DataFrame:
    """Build the summaries as of `built_at`, then rebuild them for stale meters.

    Returns each meter's staleness and its period counts before and after the rebuild.
    """
    readings = load_readings(spark, data_dir)
    daily = build_summary(filter_loaded_before(readings, built_at), UTC_DAYS)
    monthly = init_summary(readings, UTC_MONTHS).build_from(daily)

    def rebuild(summary: StoredSummary) -> tuple[str, DataFrame]:
        staleness = summary.rebuild_stale(readings).withColumnRenamed(
            "periods", "periods_before"
        )
        counts_after = (
            summary.read().groupBy("meter_id").agg(F.expr("count(*) AS periods_after"))
        )
        return summary.calendar.grain, staleness.join(counts_after, "meter_id")

    results = run_in_parallel(spark, partial(rebuild, daily), partial(rebuild, monthly))
    return labelled("grain", results).selectExpr("meter_id", "* EXCEPT (meter_id)")


DAILY_SUMMARY_STREAM_SQL = sql.summary("day")


def daily_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings, with restarts, and return the resulting summary per UTC day."""
    return _run_summary_stream(load_readings(spark, data_dir), UTC_DAYS)


MONTHLY_SUMMARY_STREAM_SQL = f"""
SELECT meter_id, period AS month, {sql.COUNTER_ENDS} FROM {sql.ends("month", LOCAL_ZONE)}
"""


def monthly_summary_stream(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Stream all readings, with restarts, and return the resulting summary per local month."""
    summary = _run_summary_stream(
        load_readings(spark, data_dir), Calendar("month", zone)
    )
    return summary.withColumn("month", to_local_time("month", zone))


CLOSED_DAYS_STREAM_SQL = f"""
WITH counted AS (
    SELECT * FROM (SELECT *, epoch({sql.period("day")}) + 25 * 3600 AS closing FROM meter_readings)
    WHERE loaded_at < to_timestamp(closing)
        AND to_timestamp(closing) <= (SELECT max(loaded_at) FROM meter_readings)
)
SELECT meter_id, timezone('UTC', {sql.period("day")}) AS day, count(*) AS readings,
    first(net ORDER BY {sql.ascending("tm, net")}) AS first_net,
    last(net ORDER BY {sql.ascending("tm, net")}) AS last_net
FROM counted GROUP BY ALL
"""


def closed_days_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed daily aggregates per meter, finalized one hour after each day ends."""
    readings = load_readings(spark, data_dir)
    closed_days = replay_into_table(readings, READINGS, "loaded_at", start_closed_days)
    return closed_days.select("meter_id", "day", "readings", "first_net", "last_net")


_BALANCE_SQL = f"""{sql.COUNTER_ENDS},
    {", ".join(f"{sql.cast_energy(sql.delta(x))} AS net_{x}" for x in ("p1", "p2", "n1", "n2"))},
    {sql.cast_energy("net_p1 + net_p2")} AS net_import, {sql.cast_energy("net_n1 + net_n2")} AS net_export,
    {sql.cast_energy("net_import - net_export")} AS net_change"""

DAILY_BALANCE_UTC_SQL = f"""
SELECT meter_id, timezone('UTC', period) AS day, {_BALANCE_SQL} FROM {sql.ends("day")}
"""


def daily_balance_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import, export and net change per meter and UTC day."""
    return summaries.add_energy_balance(
        summaries.summarize_readings(load_readings(spark, data_dir), UTC_DAYS), "day"
    )


DAILY_BALANCE_LOCAL_SQL = f"""
SELECT meter_id, period AS day, {_BALANCE_SQL} FROM {sql.ends("day", LOCAL_ZONE)}
"""


def daily_balance_local(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute import, export and net change per meter and local day (23 to 25 hours with DST)."""
    daily_summary = summaries.summarize_readings(
        load_readings(spark, data_dir), Calendar("day", zone)
    )
    return summaries.add_energy_balance(
        daily_summary.withColumn("day", to_local_time("day", zone)), "day"
    )


SUMMARY_DRIFT_AUDIT_SQL = f"""
WITH stored AS ({sql.summary("day", sql.EARLIER_READINGS)}),
wrong AS ({sql.summary("day")} EXCEPT FROM stored),
late AS (
    SELECT meter_id, timezone('UTC', {sql.period("day")}) AS day, count(*) AS late_rows
    FROM meter_readings WHERE loaded_at >= {sql.BUILT_AT} GROUP BY ALL
)
SELECT meter_id, timezone('UTC', wrong.day)::DATE AS day,
    CASE WHEN stored.day IS NULL THEN 'missing' ELSE 'changed' END AS drift, late_rows,
    timezone('UTC', wrong.day) BETWEEN '2022-10-28' AND '2024-11-04' AS in_policy
FROM wrong JOIN late USING (meter_id, day) LEFT JOIN stored USING (meter_id, day)
"""


def summary_drift_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    built_at: datetime = BUILT_AT,
) -> DataFrame:
    """Find summary days invalidated by late readings and flag those within the refresh window."""
    return summaries.drift(
        load_readings(spark, data_dir), UTC_DAYS, built_at, REFRESH_POLICIES["day"], now
    )


LATEST_DAILY_SUMMARIES_SQL = f"""
SELECT meter_id, day, (row_number() OVER (PARTITION BY meter_id ORDER BY day DESC))::INT AS place,
    {sql.COUNTER_ENDS}
FROM ({sql.summary("day")}) QUALIFY place <= 10
"""


def latest_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest daily summary rows for each meter."""
    return summaries.get_latest_summaries(
        summaries.summarize_readings(load_readings(spark, data_dir), UTC_DAYS), "day"
    )


def _read_counter_boundaries(summary: StoredSummary) -> DataFrame:
    return summary.read().selectExpr(
        "meter_id", summary.calendar.grain, *COUNTER_BOUNDARY_COLUMNS
    )


def _build_and_refresh_summary(
    readings: DataFrame,
    calendar: Calendar,
    built_at: datetime,
    now: datetime,
    policy: RefreshPolicy,
) -> DataFrame:
    summary = build_summary(filter_loaded_before(readings, built_at), calendar)
    summary.refresh(readings, now, policy)
    return _read_counter_boundaries(summary)


def _run_summary_stream(readings: DataFrame, calendar: Calendar) -> DataFrame:
    spark = readings.sparkSession
    summary = init_summary(readings, calendar)

    def start_query(landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return start_summary_stream(
            read_landing_stream(spark, landing_dir, READINGS), summary, checkpoint_dir
        )

    replay_input = readings.select("meter_id", *READING_ORDER, "loaded_at")
    replay([replay_input], "loaded_at", start_query, deliveries=3)
    return _read_counter_boundaries(summary)

"""Queries for the dashboard panels."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.periods import LOCAL_ZONE, UTC, UTC_DAYS, Calendar
from wattledger.jobs.dashboard import usage_panel
from wattledger.operators import reports
from wattledger.operators.ranges import filter_time_range
from wattledger.operators.summaries import summarize_readings
from wattledger.plans import sql
from wattledger.plans.common import NOW, build_summary
from wattledger.sources.dataset import load, load_readings

POWER_PANEL_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
ORDER_PANEL_START = datetime(2024, 10, 22, 9, 30, tzinfo=timezone.utc)

_TOTALS_SQL = f"""meter_id, period AS time, first_net AS min_net, last_net AS max_net,
    {sql.cast_energy(sql.delta("net"))} AS total, {sql.sum_deltas("p1")} AS p1, {sql.sum_deltas("p2")} AS p2,
    {sql.sum_deltas("n1")} AS n1, {sql.sum_deltas("n2")} AS n2"""
_SIGNED_SQL = f"""meter_id, period AS time, {sql.sum_deltas("p1")} AS p1, {sql.sum_deltas("p2")} AS p2,
    {sql.sum_deltas("n1", sign="-")} AS n1, {sql.sum_deltas("n2", sign="-")} AS n2"""
_TODAY_SQL = sql.filled("day", "2024-11-05", "2024-11-05", sql.ends("day", LOCAL_ZONE))

YEAR_BY_MONTH_SQL = f"""
SELECT {_TOTALS_SQL} FROM {sql.filled("month", "2024-01-01", "2024-12-01", sql.ends("month"))}
"""


def year_by_month(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = UTC
) -> DataFrame:
    """Compute this year's monthly usage from raw readings, including empty and future months."""
    return reports.year_by_month(load_readings(spark, data_dir), now, zone)


TWO_YEARS_BY_MONTH_SQL = f"""
SELECT {_TOTALS_SQL} FROM {sql.filled("month", "2023-01-01", "2024-11-01", sql.ends("month"))}
"""


def two_years_by_month(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = UTC
) -> DataFrame:
    """Compute monthly usage from January of last year through the current month."""
    return reports.two_years_by_month(load_readings(spark, data_dir), now, zone)


YEAR_BY_MONTH_SIGNED_SQL = f"""
SELECT {_SIGNED_SQL} FROM {sql.filled("month", "2024-01-01", "2024-12-01", sql.ends("month"))}
"""


def year_by_month_signed(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = UTC
) -> DataFrame:
    """Compute this year's monthly import and export per tariff, with export negated."""
    return reports.year_by_month_signed(load_readings(spark, data_dir), now, zone)


LAST_14_DAYS_SQL = f"""
SELECT {_SIGNED_SQL}, {sql.IMPORT} AS pos, {sql.sum_deltas("n1", "n2", sign="-")} AS neg
FROM {sql.filled("day", "2024-10-23", "2024-11-05", sql.ends("day", LOCAL_ZONE))}
"""


def last_14_days(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    zone: str = LOCAL_ZONE,
    days: int = 14,
) -> DataFrame:
    """Compute import and export per tariff for the last `days` local days, including empty days."""
    return reports.get_recent_daily_usage(
        load_readings(spark, data_dir), now, zone, days
    )


DAILY_USAGE_REPORT_SQL = f"""
SELECT meter_id, timezone('{LOCAL_ZONE}', timezone('UTC', period)) AS time, {sql.ENERGY_FLOW_COLUMNS}
FROM {sql.ends("day")} WHERE period BETWEEN '2024-10-15' AND '2024-11-04'
UNION ALL
SELECT meter_id, period, {sql.ENERGY_FLOW_COLUMNS} FROM {_TODAY_SQL}
"""


def daily_usage_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    summary_zone: str = UTC,
    zone: str = LOCAL_ZONE,
    days: int = 21,
) -> DataFrame:
    """Return daily grid import and export per meter.

    The previous `days` days come from the stored summary; today is computed from raw readings.
    """
    readings = load_readings(spark, data_dir)
    summary = build_summary(readings, Calendar("day", summary_zone))
    return usage_panel(summary, readings, now, zone, days)


DAILY_USAGE_REPORT_LOCAL_SQL = f"""
SELECT meter_id, period AS time, {sql.ENERGY_FLOW_COLUMNS}
FROM {sql.ends("day", LOCAL_ZONE)} WHERE period BETWEEN '2024-10-15' AND '2024-11-04'
UNION ALL
SELECT meter_id, period, {sql.ENERGY_FLOW_COLUMNS} FROM {_TODAY_SQL}
"""


def daily_usage_report_local(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the daily usage report from a local-day summary to avoid double-counting hours."""
    return daily_usage_report(spark, data_dir, now, summary_zone=zone, zone=zone)


MONTHLY_USAGE_REPORT_SQL = f"""
SELECT meter_id, period AS time, {sql.ENERGY_FLOW_COLUMNS}
FROM {sql.ends("month")} WHERE period BETWEEN '2023-01-01' AND '2024-10-01'
UNION ALL
SELECT meter_id, period, {sql.ENERGY_FLOW_COLUMNS}
FROM {sql.filled("month", "2024-11-01", "2024-11-01", sql.ends("month"))}
"""


def monthly_usage_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = UTC
) -> DataFrame:
    """Return monthly grid import and export per meter since January of last year.

    Past months come from the stored summary; the current month is computed from raw readings.
    """
    readings = load_readings(spark, data_dir)
    summary = build_summary(readings, Calendar("month", zone))
    return usage_panel(summary, readings, now, zone)


TODAY_USAGE_SQL = f"""
SELECT meter_id, period AS time, {sql.ENERGY_FLOW_COLUMNS}, '{LOCAL_ZONE}' AS active_timezone FROM {_TODAY_SQL}
"""


def today_usage(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return import and export per meter for the current local day, with the active time zone."""
    usage = reports.get_current_period_usage(
        load_readings(spark, data_dir), Calendar("day", zone), now
    )
    return usage.withColumn("active_timezone", F.lit(zone))


DAILY_NET_USE_SQL = f"""
SELECT meter_id, period::DATE AS day, year(period)::INT AS year, dayofyear(period)::INT AS doy,
    {sql.NET_USE} AS net_kwh
FROM {sql.ends("day")} WHERE period >= '2019-01-01'
"""


def daily_net_use(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Compute net usage per UTC day since 1 January five years ago, with year and day of year."""
    recent_readings = filter_time_range(
        load_readings(spark, data_dir), "tm", reports.get_overlay_start(now)
    )
    return reports.compute_daily_net_usage(
        summarize_readings(recent_readings, UTC_DAYS), now
    )


YEAR_OVERLAY_SQL = f"""
SELECT meter_id, year::VARCHAR AS metric, TIMESTAMP '2000-01-01' + to_days(doy - 1) AS time,
    {sql.cast_energy("sum(net_kwh) OVER (PARTITION BY meter_id, year ORDER BY day)")} AS value
FROM ({DAILY_NET_USE_SQL})
"""


def year_overlay(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Compute cumulative net usage for this year and the previous five, aligned by day of year."""
    summary = build_summary(load_readings(spark, data_dir), UTC_DAYS)
    return reports.build_year_overlay(summary.read(), now)


MONTH_BOUNDARY_ROWS_SQL = f"""
WITH months AS {sql.ends("month", LOCAL_ZONE, order="tm, net, pwr")}
SELECT meter_id, period AS month, first_tm AS min_ts, last_tm AS max_ts,
    first_net, first_pwr, last_net, last_pwr
FROM {sql.filled("month", "2024-01-01", "2024-12-01", "months")}
"""


def month_boundary_rows(
    spark: SparkSession, data_dir: str, now: datetime = NOW, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the first and last readings of each local month of this year."""
    return reports.get_month_boundary_readings(
        load_readings(spark, data_dir), now, zone
    )


AVERAGE_POWER_PANEL_SQL = f"""
SELECT meter_id, {sql.interval_start(6 * 3600)} AS time, avg(pwr) AS value FROM meter_readings
WHERE tm BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND {sql.NOW} GROUP BY ALL
"""


def average_power_panel(
    spark: SparkSession,
    data_dir: str,
    start: datetime = POWER_PANEL_START,
    end: datetime = NOW,
    every: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Compute average power per fixed interval over the dashboard's time range."""
    return reports.compute_average_power(
        load_readings(spark, data_dir), start, end, every
    )


HOURLY_ORDER_GRID_SQL = f"""
WITH wanted AS (
    SELECT *, {sql.period("hour", column="created")} AS hour FROM connection_orders
    WHERE created BETWEEN TIMESTAMPTZ '2024-10-22 09:30:00+00' AND {sql.NOW}
)
SELECT *, (
    SELECT count(id) FROM wanted
    WHERE hour = time AND status_name = status AND order_type = category
) AS number
FROM (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-10-22 09:00:00', TIMESTAMP '2024-11-05 12:00:00', INTERVAL 1 HOUR
    )) AS time, *
    FROM (SELECT DISTINCT status_name AS status, order_type AS category FROM wanted)
)
"""


def hourly_order_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ORDER_PANEL_START,
    end: datetime = NOW,
) -> DataFrame:
    """Count connection orders per hour, status and type, zero-filling hours with no orders."""
    return reports.build_hourly_order_grid(
        load(spark, data_dir, "connection_orders"), start, end
    )

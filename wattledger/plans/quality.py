"""Inspection queries and data quality checks for the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import inspection, quality, sketches
from wattledger.operators.copies import PRIMARY, REPLICA
from wattledger.operators.ranges import filter_trailing_window
from wattledger.plans import sql
from wattledger.plans.common import NOW
from wattledger.schema import READING_KEY, VALUES
from wattledger.sources.dataset import load_readings, load_replica
from wattledger.sources.folders import new_workspace_path
from wattledger.sources.table import create_or_replace_table

TRAILING_WEEK_READINGS_SQL = f"""
SELECT meter_id, tm, {sql.ALL_VALUES} FROM meter_readings WHERE tm >= {sql.NOW} - INTERVAL 168 HOUR
"""


def trailing_week_readings(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return all raw readings from the last seven days."""
    return filter_trailing_window(load_readings(spark, data_dir), now).selectExpr(
        *READING_KEY, *VALUES
    )


DISTINCT_WATER_VALUES_SQL = "SELECT DISTINCT meter_id, wtr FROM meter_readings"


def distinct_water_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct water counter values per meter, to check if the column is ever populated."""
    return inspection.distinct_values(load_readings(spark, data_dir), "wtr")


TABLE_ROW_COUNTS_SQL = f"""
SELECT 'meter_readings' AS table_name, count(*) AS row_count FROM meter_readings
UNION ALL SELECT 'replica_readings', count(*) FROM replica_readings
UNION ALL SELECT 'daily_summary', count(*) FROM {sql.ends("day")}
UNION ALL SELECT 'monthly_summary', count(*) FROM {sql.ends("month")}
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the primary and replica readings and in the daily and monthly summaries."""
    readings = load_readings(spark, data_dir)
    tables = {
        "meter_readings": readings,
        "replica_readings": load_replica(spark, data_dir),
    }
    return inspection.row_counts(tables).unionByName(
        inspection.summary_row_counts(readings)
    )


READING_QUALITY_PROFILE_SQL = """
SELECT meter_id, count(*) AS row_count, count(*) FILTER (tm IS NULL) AS null_times,
    count(tm) - count(DISTINCT tm) AS surplus_rows,
    count(*) FILTER (excess IS NULL) AS null_counters,
    count(*) FILTER (abs(excess) > 0.002) AS net_mismatches,
    count(*) FILTER (tm > loaded_at) AS clock_ahead
FROM (SELECT *, net::DECIMAL(28, 3) - p1 - p2 + n1 + n2 AS excess FROM meter_readings)
GROUP BY meter_id
"""


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per meter.

    Covers null timestamps, duplicates, null counters, net mismatches and timestamps
    later than the load time.
    """
    return quality.profile_data_quality(load_readings(spark, data_dir))


READING_GAPS_SQL = f"""
SELECT meter_id, lag(tm) OVER times AS gap_start, tm AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    {sql.cast_energy("net::DECIMAL(28, 3) - lag(net) OVER times")} AS unseen_net
FROM (SELECT meter_id, tm, min(net) AS net FROM meter_readings WHERE tm IS NOT NULL GROUP BY ALL)
WINDOW times AS (PARTITION BY meter_id ORDER BY tm)
QUALIFY gap_end > gap_start + INTERVAL 12 HOUR
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over twelve hours per meter, with the net energy change across each gap."""
    return quality.find_gaps(load_readings(spark, data_dir))


COUNTER_DROPS_SQL = """
SELECT meter_id, register, tm, point AS new_value, lag(tm) OVER series AS previous_tm,
    lag(point) OVER series AS previous_value,
    coalesce(lead(point) OVER series >= previous_value, false) AS recovers
FROM (
    SELECT meter_id, register, tm, min(amount) AS point
    FROM meter_readings UNPIVOT (amount FOR register IN (p1, p2, n1, n2, gas))
    WHERE tm IS NOT NULL GROUP BY ALL
)
WINDOW series AS (PARTITION BY meter_id, register ORDER BY tm)
QUALIFY new_value < previous_value
"""


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in cumulative counters and distinguish transient glitches from resets."""
    return quality.counter_drops(load_readings(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT {sql.period("month", column="loaded_at")}::DATE AS load_month,
    CASE WHEN tm IS NULL THEN 'no_time' WHEN loaded_at < tm THEN 'ahead'
        WHEN loaded_at <= tm + to_hours(1) THEN 'hour'
        WHEN loaded_at <= tm + to_hours(24) THEN 'day'
        WHEN loaded_at <= tm + to_hours(90 * 24) THEN 'quarter'
        WHEN loaded_at <= tm + to_hours(740 * 24) THEN 'policy' ELSE 'beyond' END AS lateness,
    count(*) AS row_count, count(DISTINCT meter_id) AS meters
FROM meter_readings GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion delay of readings, for comparison with the refresh policy offsets."""
    return quality.profile_lateness(load_readings(spark, data_dir))


def distinct_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading and meter counts per copy and month from stored sketches."""
    primary_sketches = sketches.build_monthly_sketches(
        load_readings(spark, data_dir), PRIMARY
    )
    replica_sketches = sketches.build_monthly_sketches(
        load_replica(spark, data_dir), REPLICA
    )
    sketch_table = create_or_replace_table(
        primary_sketches.union(replica_sketches), new_workspace_path(spark, "sketches")
    )
    return sketches.estimate_distinct_counts(sketch_table.read())

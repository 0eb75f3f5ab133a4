"""Power analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.periods import LOCAL_ZONE
from wattledger.operators import power
from wattledger.plans import sql
from wattledger.sources.dataset import load_readings

HOURLY_POWER_TIME_WEIGHTED_SQL = f"""
WITH spans AS (
    SELECT meter_id, pwr, epoch_us(tm) AS opens, epoch_us({sql.interval_start(3600)}) AS hour,
        least(lead(opens, 1, opens) OVER (PARTITION BY meter_id ORDER BY tm), opens + 3600000000)
            AS closes
    FROM {sql.POWER_POINTS}
), pieces AS (
    SELECT *, least(closes, start + 3600000000) - greatest(opens, start) AS held
    FROM (SELECT *, unnest([hour, hour + 3600000000]) AS start FROM spans)
)
SELECT meter_id, to_timestamp(start // 1000000) AS hour_start, sum(held) / 1e6 AS covered_seconds,
    sum(pwr::HUGEINT * held) / sum(held) AS mean_pwr
FROM pieces WHERE held > 0 GROUP BY ALL
"""


def hourly_power_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted hourly mean power, so that bursts of readings do not bias the mean."""
    return power.time_weighted_hourly_power(load_readings(spark, data_dir))


POWER_CHART_ENVELOPE_SQL = f"""
SELECT meter_id, {sql.interval_start(7 * 86400)} AS time,
    min(tm) AS first_tm, first(pwr ORDER BY tm, pwr) AS first_pwr,
    max(tm) AS last_tm, last(pwr ORDER BY tm, pwr) AS last_pwr,
    first(tm ORDER BY pwr, tm) AS min_tm, min(pwr) AS min_pwr,
    first(tm ORDER BY pwr DESC, tm) AS max_tm, max(pwr) AS max_pwr
FROM meter_readings WHERE tm IS NOT NULL AND pwr IS NOT NULL GROUP BY ALL
"""


def power_chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample power to the first, last, minimum and maximum point per meter and week.

    This preserves spikes that averaging would hide.
    """
    return power.chart_envelope(load_readings(spark, data_dir))


HOURLY_LOAD_PROFILE_SQL = f"""
SELECT meter_id, isodow({sql.LOCAL_TM}) >= 6 AS is_weekend, hour({sql.LOCAL_TM})::INT AS local_hour,
    count(*) AS points, avg(pwr) AS mean_pwr, median(pwr::DOUBLE) AS median_pwr,
    avg((pwr < 0)::INT) AS export_share
FROM {sql.POWER_POINTS} GROUP BY ALL
"""


def hourly_load_profile(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each meter's load profile by local hour, separately for weekdays and weekends."""
    return power.load_profile(load_readings(spark, data_dir), zone)


MONTHLY_PEAK_DEMAND_SQL = f"""
SELECT meter_id, {sql.period("month", column="quarter")}::DATE AS month, max(demand) AS peak_pwr,
    first(quarter ORDER BY demand DESC, quarter) AS peak_start, count(*)::INT AS quarters
FROM (
    SELECT meter_id, {sql.interval_start(900)} AS quarter, sum(pwr) / count(*) AS demand
    FROM {sql.POWER_POINTS} GROUP BY ALL
)
GROUP BY ALL
"""


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's peak 15-minute demand per month."""
    return power.monthly_peaks(load_readings(spark, data_dir))


def power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate power quantiles per meter and year, for a load duration curve."""
    return power.yearly_quantiles(load_readings(spark, data_dir))

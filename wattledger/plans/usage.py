"""Energy and gas usage analyses."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.periods import LOCAL_ZONE
from wattledger.operators import usage
from wattledger.plans import sql
from wattledger.sources.dataset import load_readings

USAGE_LOST_BETWEEN_DAYS_SQL = f"""
SELECT meter_id, period::DATE AS month, {sql.cast_energy(sql.delta("net"))} AS month_net, days_net,
    days_counted, {sql.cast_energy("month_net - days_net")} AS lost_net
FROM {sql.ends("month", order="tm, net")} JOIN (
    SELECT meter_id, date_trunc('month', period) AS period,
        {sql.cast_energy(f"coalesce(sum({sql.delta('net')}), 0)")} AS days_net,
        count({sql.delta("net")})::INT AS days_counted
    FROM {sql.ends("day", order="tm, net")} GROUP BY 1, 2
) USING (meter_id, period)
"""


def usage_lost_between_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily and monthly totals by computing the net usage that falls between days."""
    return usage.compute_usage_between_days(load_readings(spark, data_dir))


RESET_AWARE_MONTHLY_USAGE_SQL = f"""
SELECT meter_id, register, {sql.period("month")}::DATE AS month,
    {sql.cast_energy("sum(greatest(step, 0))")} AS used_kwh, count(*) FILTER (step < 0) AS resets
FROM (
    SELECT *, point - lag(point) OVER (PARTITION BY meter_id, register ORDER BY tm) AS step
    FROM (
        SELECT meter_id, register, tm, {sql.cast_energy("min(amount)")} AS point
        FROM meter_readings UNPIVOT (amount FOR register IN (p1, p2, n1, n2))
        WHERE tm IS NOT NULL AND amount <> 0 GROUP BY ALL
    )
)
WHERE step IS NOT NULL GROUP BY ALL
"""


def reset_aware_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage per register, handling counter resets and usage between months."""
    return usage.compute_reset_aware_monthly_usage(load_readings(spark, data_dir))


MIDNIGHT_COUNTER_ESTIMATES_SQL = f"""
WITH points AS (
    SELECT meter_id, tm, min(net)::DOUBLE AS net FROM meter_readings
    WHERE tm IS NOT NULL AND net IS NOT NULL GROUP BY ALL
), midnights AS (
    SELECT DISTINCT meter_id, day, timezone('{LOCAL_ZONE}', day::TIMESTAMP) AS midnight
    FROM (SELECT meter_id, {sql.LOCAL_TM}::DATE + unnest([0, 1, 2, 3]) AS day FROM points)
)
SELECT m.meter_id, day, b.tm AS before_tm, a.tm AS after_tm,
    CASE WHEN a.tm = b.tm THEN b.net ELSE b.net + (a.net - b.net)
        * (epoch_us(midnight) - epoch_us(b.tm)) / (epoch_us(a.tm) - epoch_us(b.tm))
    END AS net_estimate
FROM midnights m
ASOF JOIN points b ON b.meter_id = m.meter_id AND b.tm <= midnight
ASOF JOIN points a ON a.meter_id = m.meter_id AND a.tm >= midnight
WHERE a.tm <= b.tm + INTERVAL 48 HOUR
"""


def midnight_counter_estimates(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Interpolate each meter's net counter at local midnight so no usage falls between days."""
    return usage.interpolate_midnight_readings(load_readings(spark, data_dir), zone)


FLEET_USAGE_TOTALS_SQL = f"""
SELECT period::DATE AS day, count(*) AS meters, count(*) FILTER (suspect) AS suspect_meters,
    {sql.cast_energy("coalesce(sum(taken) FILTER (NOT suspect), 0)")} AS import_kwh,
    {sql.cast_energy("coalesce(sum(returned) FILTER (NOT suspect), 0)")} AS export_kwh,
    count(*) FILTER (NOT suspect AND returned > taken) AS net_exporters
FROM (
    SELECT period, {sql.IMPORT} AS taken, {sql.EXPORT} AS returned,
        least(taken, returned) < 0 OR greatest(taken, returned) > 500 AS suspect
    FROM {sql.ends("day", LOCAL_ZONE)}
)
GROUP BY period
"""


def fleet_usage_totals(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum fleet-wide import and export per local day, excluding counter resets and outliers."""
    return usage.compute_fleet_totals(load_readings(spark, data_dir), zone)


_MONTHS_SQL = f"""(
    SELECT meter_id, period::DATE AS month, {sql.IMPORT} AS import_kwh, {sql.EXPORT} AS export_kwh
    FROM {sql.ends("month")}
)"""

TOP_IMPORTERS_BY_MONTH_SQL = f"""
SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY import_kwh DESC, meter_id))::INT AS place,
    meter_id, import_kwh, import_kwh::DOUBLE / sum(import_kwh) OVER (PARTITION BY month) AS share
FROM {_MONTHS_SQL} WHERE import_kwh > 0 QUALIFY place <= 10
"""


def top_importers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten meters by grid import, with their share of the total."""
    return usage.get_top_importers(load_readings(spark, data_dir))


YEAR_OVER_YEAR_MONTHS_SQL = f"""
WITH months AS {_MONTHS_SQL}
SELECT this.*, {sql.cast_energy("this.import_kwh - earlier.import_kwh")} AS import_change,
    {sql.cast_energy("this.export_kwh - earlier.export_kwh")} AS export_change
FROM months this LEFT JOIN months earlier
    ON earlier.meter_id = this.meter_id AND earlier.month + INTERVAL 1 YEAR = this.month
"""


def year_over_year_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly import and export with the same month of the previous year."""
    return usage.compute_year_over_year(load_readings(spark, data_dir))


DAILY_GAS_USAGE_SQL = f"""
WITH metered AS (SELECT * FROM meter_readings WHERE gas IS NOT NULL),
days AS (
    SELECT meter_id, period::DATE AS day, {sql.cast_energy(sql.delta("gas"))} AS gas_used
    FROM {sql.ends("day", LOCAL_ZONE, "metered", "tm, gas")}
)
SELECT this.*, avg(week.gas_used) AS week_mean, count(*)::INT AS week_days
FROM days this JOIN days week
    ON week.meter_id = this.meter_id AND week.day BETWEEN this.day - 6 AND this.day
GROUP BY ALL
"""


def daily_gas_usage(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute gas usage per local day, with a seven-day moving average."""
    return usage.compute_daily_gas_usage(load_readings(spark, data_dir), zone)


UNUSUAL_USAGE_DAYS_SQL = f"""
WITH days AS {sql.VALID_DAILY_IMPORTS}
SELECT meter_id, day, import_kwh, usual::DOUBLE AS usual_kwh,
    if(import_kwh > usual, 'high', 'low') AS direction
FROM (
    SELECT this.*, median(earlier.import_kwh::DECIMAL(18, 4)) AS usual
    FROM days this JOIN days earlier
        ON earlier.meter_id = this.meter_id AND earlier.day BETWEEN this.day - 28 AND this.day - 1
    GROUP BY ALL HAVING count(*) >= 7
)
WHERE import_kwh > 3 * usual OR 3 * import_kwh < usual
"""


def unusual_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a meter's import is far above or below its rolling median."""
    return usage.detect_daily_import_anomalies(load_readings(spark, data_dir))

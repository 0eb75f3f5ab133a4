"""Streaming panel queries. Each replays all input rows and returns the stream's final output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import sql
from wattledger.plans.common import NOW
from wattledger.schema import ORDERS, READINGS
from wattledger.sources.dataset import load, load_readings
from wattledger.streaming import panels
from wattledger.streaming.replay import replay_into_table

LIVE_METER_STATE_STREAM_SQL = f"""
SELECT meter_id, tm, net, pwr, gas, tm < {sql.NOW} - INTERVAL 24 HOUR AS silent
FROM meter_readings WHERE tm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY {sql.descending("tm, net, pwr, gas")}) = 1
"""


def live_meter_state_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each meter's latest reading, flagging meters that have not reported for over a day."""
    readings = load_readings(spark, data_dir).select(
        *panels.METER_STATE_COLUMNS, "loaded_at"
    )
    state = replay_into_table(readings, READINGS, "loaded_at", panels.start_meter_state)
    return panels.flag_silent_meters(state, now)


SLIDING_POWER_STREAM_SQL = f"""
SELECT {sql.interval_start(900)} - to_minutes(15 * back) AS span_start, count(*) AS readings,
    avg(pwr) AS mean_pwr, min(pwr) AS min_pwr, max(pwr) AS max_pwr
FROM (SELECT tm, pwr, unnest([0, 1, 2, 3]) AS back FROM meter_readings)
WHERE tm IS NOT NULL AND pwr IS NOT NULL GROUP BY ALL
"""


def sliding_power_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide power over a one-hour window that slides every 15 minutes."""
    readings = load_readings(spark, data_dir).select("tm", "pwr", "loaded_at")
    return replay_into_table(
        readings, READINGS, "loaded_at", panels.start_sliding_power
    )


HOURLY_ORDER_COUNTS_STREAM_SQL = f"""
SELECT {sql.interval_start(3600, "created")} AS hour_start, status_name, order_type, count(id) AS number
FROM connection_orders WHERE created IS NOT NULL GROUP BY ALL
"""


def hourly_order_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connection orders by hour, status and type."""
    orders = load(spark, data_dir, "connection_orders")
    return replay_into_table(orders, ORDERS, "id", panels.start_order_counts)

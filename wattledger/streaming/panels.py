"""Streaming aggregations that maintain the tables for live dashboard panels.

State grows with the number of meters or time windows rather than rows, so no watermark is needed
and late data is never dropped. Each batch contains the updated aggregates for the groups that
changed, so writes are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.periods import DAY, to_utc, instant
from wattledger.jobs.updates import upsert
from wattledger.operators.groups import max_row_per_key
from wattledger.operators.power import filter_valid_power
from wattledger.operators.ranges import filter_timestamped_readings
from wattledger.operators.reports import count_orders_by_hour
from wattledger.session import at_most_partitions
from wattledger.sources.layout import Layout
from wattledger.sources.table import Batch, Table
from wattledger.streaming.runner import for_each_batch

METER_STATE_COLUMNS = ("meter_id", "tm", "net", "pwr", "gas")
MIN_STATE_PARTITIONS = 8
MAX_STATE_PARTITIONS = 256


def start_meter_state(
    readings: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per meter. Late-arriving older readings do not overwrite it."""
    selected_df = filter_timestamped_readings(readings).select(*METER_STATE_COLUMNS)
    table = Table(readings.sparkSession, target, Layout(order=("meter_id",)))
    return _start_upsert_stream(
        max_row_per_key(selected_df, ["meter_id"]),
        table,
        ["meter_id"],
        checkpoint,
        every,
    )


def flag_silent_meters(
    meter_state: DataFrame, now: datetime, timeout: timedelta = DAY
) -> DataFrame:
    """Add the `silent` flag to the meter state at read time, as it depends on the current time."""
    return meter_state.withColumn(
        "silent", F.col("tm") < instant(to_utc(now) - timeout)
    )


def start_sliding_power(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    span: str = "1 hour",
    step: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the fleet-wide reading count and mean, min and max power over a sliding window."""
    window_stats = (
        filter_valid_power(readings)
        .groupBy(F.window("tm", span, step))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(pwr) / count(*) AS mean_pwr"),
            F.expr("min(pwr) AS min_pwr"),
            F.expr("max(pwr) AS max_pwr"),
        )
        .selectExpr("window.start AS span_start", "* EXCEPT (window)")
    )
    table = Table(readings.sparkSession, target, Layout("span_start", "year"))
    return _start_upsert_stream(window_stats, table, ["span_start"], checkpoint, every)


def start_order_counts(
    orders: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain connection order counts by hour, status and type."""
    table = Table(orders.sparkSession, target, Layout("hour_start", "month"))
    key_columns = ["hour_start", "status_name", "order_type"]
    return _start_upsert_stream(
        count_orders_by_hour(orders), table, key_columns, checkpoint, every
    )


def _start_upsert_stream(
    agg_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        # Spark 4.1 cannot cache a batch that reports an output ordering; coalesce clears it.
        upsert(table, batch_df.coalesce(MAX_STATE_PARTITIONS), key_columns)

    table.create(agg_df.schema)
    # Cap the state partitions: each one writes files in every batch, and this state is small.
    parallelism = max(table.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    with at_most_partitions(table.spark, min(parallelism, MAX_STATE_PARTITIONS)):
        return for_each_batch(agg_df, upsert_batch, checkpoint, every)

"""Streaming summaries of readings, either updated continuously or emitted once when a day closes.

State is kept in the stored table. A watermark would drop late readings, and a state store without
one would retain every day for every meter indefinitely.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.periods import DAY, HOUR, interval_start, to_micros
from wattledger.jobs.summaries import StoredSummary
from wattledger.operators.groups import aggregate_first_and_last, merge_first_and_last
from wattledger.session import cached, run_in_parallel
from wattledger.sources.layout import Layout
from wattledger.sources.table import Batch, Table
from wattledger.streaming.runner import for_each_batch


def start_summary_stream(
    readings: DataFrame,
    summary: StoredSummary,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update a stored summary, including late and out-of-order readings."""
    return for_each_batch(
        readings, lambda batch_df, _: summary.absorb(batch_df), checkpoint, every
    )


def start_closed_days(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    grace: timedelta = HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Append each meter's daily summary to `target` once, `grace` after the UTC day ends.

    Stream time is the maximum `loaded_at` seen so far. Readings that are loaded or arrive after
    their day has closed go to `<target>_late`. Aggregates for open days are kept in `<target>_open`.
    """
    spark = readings.sparkSession
    closed_days = Table(spark, target, Layout("day", "year", order=("meter_id",)))
    open_days = Table(spark, f"{closed_days.path}_open")
    late_readings = Table(spark, f"{closed_days.path}_late")
    closes_at = F.unix_micros("day") + to_micros(DAY + grace)

    def close_days(batch_df: DataFrame, batch: Batch) -> None:
        if open_days.has_applied(batch):
            return
        previous_stream_time = F.lit(open_days.version.notes.get("clock"))
        seen_at = F.greatest(F.unix_micros("loaded_at"), previous_stream_time)
        stream_time = batch_df.agg(
            F.coalesce(F.max(seen_at), previous_stream_time)
        ).first()[0]

        dated_df = batch_df.withColumn("day", interval_start("tm", DAY))
        on_time_df = dated_df.filter(seen_at < closes_at)
        late_df = dated_df.filter(seen_at >= closes_at)
        key_columns = ["day", "meter_id"]
        agg_df = aggregate_first_and_last(
            on_time_df, key_columns, ("tm", "net"), readings=F.count("*")
        )
        open_df = open_days.create(agg_df.schema).rows()
        daily_df = merge_first_and_last(
            open_df.unionByName(agg_df), key_columns, readings=F.sum("readings")
        )
        with cached(daily_df):
            run_in_parallel(
                spark,
                lambda: closed_days.append(
                    daily_df.filter(closes_at <= F.lit(stream_time)), batch
                ),
                lambda: late_readings.append(late_df, batch),
            )
            open_days.replace(
                daily_df.filter(closes_at > F.lit(stream_time)),
                batch,
                clock=stream_time,
            )

    return for_each_batch(readings, close_days, checkpoint, every)

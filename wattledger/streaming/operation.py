"""Concurrent ingestion, sync, compaction and summary updates for a readings table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS
from wattledger.jobs.readings import compact
from wattledger.jobs.sync import copy_missing
from wattledger.jobs.updates import recover_pending_move
from wattledger.operators.ranges import filter_timestamped_readings
from wattledger.session import run_in_parallel
from wattledger.sources.layout import Layout
from wattledger.sources.table import Table
from wattledger.streaming.polls import start_ingest


def run_ingest_with_maintenance(
    table: Table,
    source: str,
    primary: DataFrame,
    checkpoint: str,
    file_format: str = "json",
) -> DataFrame:
    """Ingest the files available in `source` while syncing, compacting and summarising the table.

    Once ingestion and sync finish, the table is compacted and summarised again. The total row count
    of the table and `<table>_set_aside` is reconciled against the initial count plus appended rows.
    Returns the summary from `update_daily_counts`.
    """
    spark, quarantine = table.spark, Table(table.spark, f"{table.path}_set_aside")
    start_table = table.reopened()
    recover_pending_move(start_table)
    initial_count = _count_stored_rows(start_table, quarantine.reopened())

    ingest_query = start_ingest(spark, source, table.path, checkpoint, file_format)
    run_in_parallel(
        spark,
        ingest_query.awaitTermination,
        lambda: copy_missing(primary, table.reopened()),
        lambda: compact(table.reopened(), quarantine.reopened()),
        lambda: update_daily_counts(table.reopened()),
    )

    end_table, quarantine = table.reopened(), quarantine.reopened()
    compact(end_table, quarantine)
    expected = initial_count + _count_appended_rows(start_table, end_table)
    actual = _count_stored_rows(end_table, quarantine)
    if actual != expected:
        raise RuntimeError(
            f"{table.path} accounts for {actual} readings instead of {expected}"
        )
    return update_daily_counts(end_table)


def update_daily_counts(readings: Table) -> DataFrame:
    """Update and return `<table>_days`: reading count, ID count and time range per meter and UTC day.

    Only partitions that have changed since the last update are recomputed.
    """
    version = readings.version
    daily_table = Table(
        readings.spark,
        f"{readings.path}_days",
        Layout("first_tm", version.layout.grain),
    )
    last_processed = daily_table.version.notes.get("readings_version")
    changed_partitions = (
        version.changed_since(readings.version_at(last_processed))
        if last_processed
        else version.partitions()
    )
    counts_df = (
        filter_timestamped_readings(readings.rows(changed_partitions))
        .groupBy("meter_id", UTC_DAYS.period_of("tm").alias("day"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT id) AS ids"),
            F.expr("min(tm) AS first_tm"),
            F.expr("max(tm) AS last_tm"),
        )
    )
    daily_table.create(counts_df.schema)
    daily_table.replace_partitions(
        counts_df, changed_partitions, readings_version=version.number
    )
    return daily_table.rows()


def _count_stored_rows(table: Table, quarantine: Table) -> int:
    quarantined_count = (
        quarantine.exists and quarantine.rows().selectExpr("sum(copies)").first()[0]
    )
    return table.rows().count() + (quarantined_count or 0)


def _count_appended_rows(start_table: Table, end_table: Table) -> int:
    """Count the rows added by append-only commits between the two table versions."""
    version_numbers = range(start_table.version.number, end_table.version.number + 1)
    snapshot_pairs = pairwise(
        set(end_table.version_at(n).folders) for n in version_numbers
    )
    return end_table.rows_in(
        [name for old, new in snapshot_pairs if old <= new for name in new - old]
    ).count()

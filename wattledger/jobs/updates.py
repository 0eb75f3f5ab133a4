"""Apply a batch to a large stored table, reading and rewriting only the affected partitions.

Only lists of days or buckets are collected to the driver; the calendar or layout bounds their size.
"""

from collections.abc import Callable, Collection, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS
from wattledger.operators.lookups import KeyBloomFilter
from wattledger.session import cached
from wattledger.sources.table import Batch, Table
from wattledger.sources.versions import NULL_PARTITION

MAX_BROADCAST_KEYS = 1_000_000
MAX_TIME_RANGES = 16


def read_matching_rows(batch: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Return the stored rows that match the batch on `key`, which must include the timestamp.

    The table must be partitioned by time. The scan is pruned to the folders and row groups around
    the batch's timestamps. Keys are broadcast unless the batch is large, so unmatched stored rows
    are not shuffled.
    """
    time_col = table.version.layout.column
    day_stats = (
        batch.groupBy(
            UTC_DAYS.period_of(time_col), partition_name(table).alias("partition")
        )
        .agg(
            F.expr(f"unix_micros(min({time_col})) AS first"),
            F.expr(f"unix_micros(max({time_col})) AS last"),
            F.expr("count(*) AS size"),
        )
        .collect()
    )
    existing_df = table.rows(day.partition for day in day_stats).filter(
        _build_time_filter(time_col, day_stats)
    )
    keys_df = batch.select(*key)
    is_small = sum(day.size for day in day_stats) <= MAX_BROADCAST_KEYS
    return existing_df.join(
        F.broadcast(keys_df) if is_small else keys_df.distinct(), list(key), "left_semi"
    )


def partition_name(table: Table) -> Column:
    """Return each row's partition name under the table's layout."""
    return F.coalesce(
        table.version.layout.partition().cast("string"), F.lit(NULL_PARTITION)
    )


def list_affected_partitions(df: DataFrame, table: Table) -> list[str]:
    """List the table partitions that the rows of `df` belong to."""
    return [name for (name,) in df.select(partition_name(table)).distinct().collect()]


def merge_into(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    **notes: Any,
) -> None:
    """Overwrite the affected partitions with `merge_fn(existing_df, updates_df)`.

    `updates_df` is evaluated twice, first to find its partitions, so cache it if it is expensive.
    """
    table.create(updates_df.schema)
    if partitions := list_affected_partitions(updates_df, table):
        table.replace_partitions(
            merge_fn(table.rows(partitions), updates_df), partitions, **notes
        )


def upsert(
    table: Table, updates_df: DataFrame, key: Sequence[str], keep: str = "true"
) -> None:
    """Insert or replace rows, matching on `key` with null-safe equality.

    An update that does not satisfy the SQL predicate `keep` deletes the rows with its key instead.
    """

    def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        same_key = F.expr(" AND ".join(f"stored.{name} <=> new.{name}" for name in key))
        unchanged_df = existing_df.alias("stored").join(
            new_df.alias("new"), same_key, "left_anti"
        )
        return unchanged_df.unionByName(new_df.filter(keep))

    with cached(updates_df):
        merge_into(table, updates_df, apply_updates)


def consolidate(
    table: Table,
    max_folders: int = 1,
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact the partitions that appends have fragmented across more than `max_folders` folders.

    Rows are unchanged unless `reduce_fn` reduces them. Concurrent appends are safe.
    """
    partitions = (
        table.version.folders_of([name]) for name in table.version.partitions()
    )
    if fragmented := [
        folder
        for folders in partitions
        if len(folders) > max_folders
        for folder in folders
    ]:
        table.commit(table.stage(reduce_fn(table.rows_in(fragmented))), fragmented)


def move_rows(
    table: Table,
    target: Table,
    partitions: Collection,
    retain_fn: Callable[[DataFrame], DataFrame],
    move_fn: Callable[[DataFrame, DataFrame], DataFrame],
    key_filter: KeyBloomFilter | None = None,
) -> None:
    """Overwrite partitions with `retain_fn(df)` and append `move_fn(df, retained_df)` to `target`.

    Both results are staged before either table changes. The source commit then records the folders
    pending for the target. A move that fails before that commit adds nothing, and one interrupted
    after it is completed by the next move. Concurrent appends are safe.

    With `key_filter`, both functions receive only matching rows. All other rows are retained, and
    are shuffled only if they are in small files that need merging.
    """
    recover_pending_move(table)
    folders = table.version.folders_of(partitions)
    df = table.rows_in(folders)
    if key_filter:
        df = key_filter.matching(df)
        small_files_df, large_files_df = map(
            key_filter.others, table.small_and_large(folders)
        )
        retained_folders = table.stage(
            retain_fn(df).unionByName(small_files_df), in_place=large_files_df
        )
        moved_df = move_fn(df, key_filter.matching(table.rows_in(retained_folders)))
    else:
        retained_folders = table.stage(retain_fn(df))
        moved_df = move_fn(df, table.rows_in(retained_folders))
    pending_folders = target.create(moved_df.schema).stage(moved_df)
    batch = [table.path, table.version.number]
    table.commit(
        retained_folders,
        folders,
        last_move={"to": target.path, "folders": pending_folders, "batch": batch},
    )
    target.commit(pending_folders, batch=Batch(*batch))


def recover_pending_move(table: Table) -> None:
    """Complete the last `move_rows` from a table if it was interrupted between its two commits."""
    if move := table.version.notes.get("last_move"):
        Table(table.spark, move["to"]).commit(
            move["folders"], batch=Batch(*move["batch"])
        )


def _build_time_filter(column: str, days: Sequence[Row]) -> str:
    """Build a predicate covering `days` with a few ranges on the raw column, for Parquet pushdown.

    Timestamps before 1970 share one open-ended range, because Spark shifts pushed-down bounds that
    fall in October 1582.
    """
    bounds = sorted((day.first, day.last) for day in days if (day.last or 0) > 0)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *widest_gaps[: MAX_TIME_RANGES - 1], len(bounds)})
    range_filters = [
        f"{column} BETWEEN timestamp_micros({bounds[a][0]}) AND timestamp_micros({bounds[b - 1][1]})"
        for a, b in pairwise(split_points)
    ]
    null_or_pre_epoch = f"{column} IS NULL OR {column} <= timestamp_micros(0)"
    return " OR ".join(
        [*range_filters, null_or_pre_epoch if len(bounds) < len(days) else "false"]
    )

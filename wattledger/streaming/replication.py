"""Replication of any table keyed by `id` from a change data capture (CDC) stream of full rows.

A table stores the latest version of each ID, including delete tombstones, so changes may be late,
duplicated or out of order, and a late change cannot restore a deleted record.

Even a small batch touches every bucket of a large table. Its latest changes are therefore appended
to a journal, `<path>_journal`, which `read_active_records` merges with the table on read. The
journal is compacted into the table once it reaches a set fraction of the table's size, which keeps
the rewrite cost proportional to the volume of changes.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.updates import merge_into
from wattledger.operators.groups import max_row_per_key
from wattledger.operators.records import DELETE, filter_local_writes, snapshot_to_events
from wattledger.session import run_in_parallel
from wattledger.sources.layout import Layout, estimate_size_bytes, hash_bucket_layout
from wattledger.sources.table import Batch, Table
from wattledger.streaming.runner import for_each_batch

# Sort keys for picking the latest version. Snapshot rows have no `change_seq` and sort lowest.
_LOG_ORDER = ("change_seq",)
_LAST_UPDATE_ORDER = ("updated_at", "change_seq", "precedence")

# Journal compaction interval in batches, and the journal-to-table size ratio that triggers a merge.
TIDY_EVERY, FOLD_SHARE = 16, 0.25


def open_journal(spark: SparkSession, path: str) -> Table:
    """Open the journal of changes not yet merged into the replicated table at `path`."""
    return Table(spark, f"{path.rstrip('/')}_journal", Layout(order=("id",)))


def read_active_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest version of each record in a replicated table, excluding deleted records."""
    # Open the journal first so that a concurrent merge yields duplicate changes, not missing ones.
    journal_df = open_journal(spark, path).rows()
    base_df = Table(spark, path).rows()
    order = _LAST_UPDATE_ORDER if "precedence" in base_df.columns else _LOG_ORDER
    changed_ids = journal_df.select("id")
    candidates_df = base_df.join(changed_ids, "id", "left_semi").unionByName(journal_df)
    unchanged_df = base_df.join(changed_ids, "id", "left_anti")
    latest_df = unchanged_df.unionByName(max_row_per_key(candidates_df, ["id"], order))
    return latest_df.filter(F.col("op") != DELETE).drop(
        "op", "change_seq", "precedence"
    )


def subscribe(
    publisher: DataFrame,
    changes: DataFrame,
    node: str,
    target: str,
    checkpoint: str,
    initial_snapshot: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the local writes of `node` to the table at `target` in change log order.

    With `initial_snapshot`, a new table is initialised with a copy of the publisher's rows.
    """
    table = Table(changes.sparkSession, target, hash_bucket_layout(publisher, "id"))
    snapshot = snapshot_to_events(publisher)
    open_journal(table.spark, target).create(snapshot.schema)
    if initial_snapshot and not table.exists:
        table.replace(snapshot)
    table.create(snapshot.schema)
    events = filter_local_writes(changes, node).select(*snapshot.columns)
    return for_each_batch(
        events, partial(_apply_changes, [table], _LOG_ORDER), checkpoint, every
    )


def replicate_between(
    nodes: Sequence[tuple[DataFrame, str]],
    changes: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Replicate local writes between writable nodes with last-write-wins conflict resolution.

    `nodes` gives each node's initial snapshot and table path. The snapshots are merged once to
    initialise the tables, with ties resolved in favour of the node listed first.
    """
    spark = changes.sparkSession
    tables = [Table(spark, path, hash_bucket_layout(df, "id")) for df, path in nodes]
    snapshots = [
        snapshot_to_events(df).withColumn("precedence", F.lit(-position))
        for position, (df, _) in enumerate(nodes)
    ]
    merged_df = max_row_per_key(
        reduce(DataFrame.union, snapshots), ["id"], _LAST_UPDATE_ORDER
    )
    for table in tables:
        open_journal(spark, table.path).create(merged_df.schema)
    missing_tables = [table for table in tables if not table.exists]
    run_in_parallel(
        spark, *(partial(table.replace, merged_df) for table in missing_tables)
    )
    events = (
        filter_local_writes(changes)
        .withColumn("precedence", F.lit(0))
        .select(*merged_df.columns)
    )
    return for_each_batch(
        events, partial(_apply_changes, tables, _LAST_UPDATE_ORDER), checkpoint, every
    )


def _apply_changes(
    tables: Sequence[Table], order: Sequence[str], events: DataFrame, batch: Batch
) -> None:
    def update_journal(table: Table) -> None:
        journal = open_journal(table.spark, table.path)
        journal.append(max_row_per_key(events, ["id"], order), batch)
        _compact_journal(table, journal, order, batch.number + 1)

    run_in_parallel(
        tables[0].spark, *(partial(update_journal, table) for table in tables)
    )


def _compact_journal(
    table: Table, journal: Table, order: Sequence[str], batch_count: int
) -> None:
    """Periodically merge the journal into the table, or run tiered compaction on its latest folders."""

    def merge_latest(*dfs: DataFrame) -> DataFrame:
        return max_row_per_key(reduce(DataFrame.unionByName, dfs), ["id"], order)

    while batch_count % TIDY_EVERY == 0 and (folders := journal.version.folders):
        if estimate_size_bytes(journal.rows()) >= FOLD_SHARE * estimate_size_bytes(
            table.rows()
        ):
            merge_into(table, journal.rows(), merge_latest)
            journal.commit(removed=folders)
        else:
            recent_folders = folders[-TIDY_EVERY:]
            journal.commit(
                journal.stage(merge_latest(journal.rows_in(recent_folders))),
                recent_folders,
            )
        batch_count //= TIDY_EVERY

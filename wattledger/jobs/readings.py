"""Readings table maintenance: inserts, compaction, archival, backfills, keys and exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import instant
from wattledger.jobs.updates import move_rows, list_affected_partitions
from wattledger.operators.compaction import (
    first_loaded,
    get_hourly_first_and_last,
    surplus,
)
from wattledger.operators.keys import UID_PREFIX, duplicate_keys, with_new_ids, with_uid
from wattledger.operators.lookups import KeyBloomFilter
from wattledger.operators.polls import offered_values
from wattledger.operators.ranges import filter_time_range
from wattledger.schema import DROPPED_VALUES, READING_KEY
from wattledger.session import cached
from wattledger.sources.folders import materialize, materialized, scratch_folder
from wattledger.sources.ordered import read_in_order, write_in_order
from wattledger.sources.table import Batch, Table

log = logging.getLogger(__name__)

# Maximum number of rows that compaction broadcasts, regardless of the number of duplicate keys.
MAX_BROADCAST_TIMES = 1_000_000


@dataclass(frozen=True)
class KeyReport:
    """Key assignment result. Ids above `numbered_after` are new; duplicates rule out `id` as a key."""

    numbered_after: int
    repeated_ids: int


def highest_id(table: Table) -> int:
    """Return the highest id ever issued or stored, or 0. Jobs track it in the version metadata."""
    if table.version.notes.get("highest_id") is not None:
        return table.version.notes["highest_id"]
    if "id" not in table.columns:
        return 0
    return table.read().selectExpr("nvl(max(id), 0)").first()[0]


def reserve_ids(table: Table, count: int) -> int:
    """Atomically reserve the next `count` ids and return the previous highest id."""
    while True:
        table.version = table.reopened().version
        last_id = highest_id(table)
        try:
            table.commit(highest_id=last_id + count)
            return last_id
        except FileExistsError:
            log.info("another writer of %s took the next ids first", table.path)


def insert_readings(
    table: Table,
    df: DataFrame,
    key: Sequence[str] = READING_KEY,
    batch: Batch | None = None,
) -> list[str]:
    """Append rows, populating whichever of `id`, `uid` and `loaded_at` the table has.

    `key` must uniquely identify each distinct row. Ids are reserved first, so rows are written only
    once even with concurrent writers; a failure in between leaves an id gap. Returns the new folders.
    """
    columns = table.columns
    if "loaded_at" in columns:
        df = df.withColumn("loaded_at", instant(datetime.now(timezone.utc)))
    if "id" not in columns or table.has_applied(batch):
        return table.append(df, batch)

    with cached(with_new_ids(df, key, after=0)) as numbered_df:
        id_count = numbered_df.selectExpr("nvl(max(id), 0)").first()[0]
        keyed_df = numbered_df.withColumn(
            "id", F.col("id") + reserve_ids(table, id_count)
        )
        return table.append(with_uid(keyed_df) if "uid" in columns else keyed_df, batch)


def compact(
    table: Table, quarantine_table: Table, since: datetime | None = None
) -> None:
    """Deduplicate by meter and timestamp, keeping the first row loaded, and merge small files.

    Duplicates and rows with a null timestamp move to `quarantine_table`, with their occurrence
    count in `copies`. Their ids are never reused. Rows before `since` and rows appended
    concurrently are left unchanged.

    Duplicates are detected from the key columns alone, and only rows with those keys are compared.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped_df = first_loaded(filter_time_range(df, "tm", since))
        return (
            deduped_df.union(filter_time_range(df, "tm", end=since))
            if since
            else deduped_df
        )

    reserve_ids(table, 0)
    partitions = table.version.partitions(since)
    keys_df = table.rows(partitions).select(*READING_KEY)
    duplicate_keys_df = duplicate_keys(keys_df, READING_KEY).select(*READING_KEY)
    null_keys_df = keys_df.filter("meter_id IS NULL OR tm IS NULL").distinct()
    with materialized(duplicate_keys_df.union(null_keys_df)) as affected_keys_df:
        key_filter = KeyBloomFilter(affected_keys_df, READING_KEY, MAX_BROADCAST_TIMES)
        move_rows(table, quarantine_table, partitions, deduplicate, surplus, key_filter)


def archive(table: Table, archive_table: Table, cutoff: datetime) -> None:
    """Move readings before `cutoff` to `archive_table`, except each hour's first and last.

    Daily and monthly summaries are unaffected in any time zone with a whole-hour UTC offset.
    Identical rows are archived once with a `copies` count; `explode_duplicates` restores them.
    """
    is_old = (F.col("tm") < instant(cutoff)).eqNullSafe(True)
    reserve_ids(table, 0)
    move_rows(
        table,
        archive_table,
        table.version.partitions(until=cutoff),
        lambda df: get_hourly_first_and_last(df.filter(is_old)).union(
            df.filter(~is_old)
        ),
        lambda df, retained_df: surplus(df.filter(is_old), retained_df.filter(is_old)),
    )


def backfill(
    polls_df: DataFrame, table: Table, fields: Sequence[str] = DROPPED_VALUES
) -> DataFrame:
    """Backfill nulls in `fields` from poll responses with the same meter and timestamp.

    Only affected partitions are rewritten, in a single commit. Returns the updated rows, with the
    number of backfilled values in `filled`; a rerun returns no rows.
    """
    values_df = offered_values(polls_df, fields).withColumnsRenamed(
        {n: f"_{n}" for n in fields}
    )
    fill_count_sql = " + ".join(
        f"int({name} IS NULL AND _{name} IS NOT NULL)" for name in fields
    )
    with materialized(values_df) as lookup_df:

        def fill_nulls(partitions: Sequence[str]) -> DataFrame:
            return (
                table.rows(partitions)
                .join(lookup_df, list(READING_KEY), "left")
                .withColumn("filled", F.expr(fill_count_sql))
                .withColumns({name: F.coalesce(name, f"_{name}") for name in fields})
                .select(*table.columns, "filled")
            )

        updated_df = materialize(
            fill_nulls(list_affected_partitions(lookup_df, table)).filter("filled > 0"),
            "gains",
        )
        if affected_partitions := list_affected_partitions(updated_df, table):
            staged_folders = table.stage(fill_nulls(affected_partitions).drop("filled"))
            table.commit(staged_folders, table.version.folders_of(affected_partitions))
    return updated_df


def add_surrogate_key(table: Table, prefix: str = UID_PREFIX) -> KeyReport:
    """Assign missing ids in timestamp order, continuing from the highest id, and derive `uid`.

    Only partitions containing a missing id or a missing or mismatched uid are rewritten.
    """
    for name, data_type in {"id": "bigint", "uid": "string"}.items():
        if name not in table.columns:
            table.add_column(name, data_type)
    df, last_id = table.rows(), highest_id(table)
    uids_df = with_uid(df.withColumnRenamed("uid", "stored"), prefix)
    if partitions := list_affected_partitions(
        uids_df.filter("(uid = stored) IS NOT TRUE"), table
    ):
        with scratch_folder(table.spark) as temp_dir:
            affected_df = table.rows(partitions)
            order = [F.asc_nulls_last("tm"), F.asc("meter_id")]
            write_in_order(
                affected_df.filter("id IS NULL"), order, f"{temp_dir}/sorted"
            )
            numbered_df = read_in_order(table.spark, f"{temp_dir}/sorted")
            numbered_df = numbered_df.withColumn("id", F.col("place") + last_id).drop(
                "place"
            )
            keyed_df = with_uid(
                affected_df.filter("id IS NOT NULL").unionByName(numbered_df), prefix
            )
            id_count = (
                table.spark.read.schema(df.schema).parquet(f"{temp_dir}/sorted").count()
            )
            table.replace_partitions(
                keyed_df, partitions, highest_id=last_id + id_count
            )

    report = KeyReport(last_id, duplicate_keys(df, ["id"]).count())
    if report.repeated_ids:
        log.warning(
            "%s repeats %d ids, so id cannot be its key",
            table.path,
            report.repeated_ids,
        )
    return report


def export_newest_first(readings_df: DataFrame, output_path: str) -> None:
    """Write all readings to a new folder, sorted by timestamp descending with nulls first."""
    tiebreakers = [F.asc_nulls_last(name) for name in ("meter_id", "net", "pwr")]
    write_in_order(readings_df, [F.desc_nulls_first("tm"), *tiebreakers], output_path)

"""Compaction, archival, backfill, key generation and export of the readings table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs import readings as upkeep
from wattledger.operators.compaction import explode_duplicates, with_copy_counts
from wattledger.operators.inspection import labelled
from wattledger.operators.keys import duplicate_keys, validate_key
from wattledger.plans import sql
from wattledger.plans.common import create_working_copy
from wattledger.schema import COUNTERS, DROPPED_VALUES, INGESTED_VALUES, READING_KEY
from wattledger.sources.dataset import load, load_readings, load_replica
from wattledger.sources.folders import scratch_folder, new_workspace_path
from wattledger.sources.landing import write_landing_files
from wattledger.sources.ordered import read_in_order
from wattledger.sources.table import Table
from wattledger.streaming.operation import run_ingest_with_maintenance

# Readings before this cutoff are outside the daily refresh's lookback window.
ARCHIVE_BEFORE = datetime(2022, 10, 28, tzinfo=timezone.utc)

CANDIDATE_KEYS = (
    ("meter_readings", ("id",)),
    ("meter_readings", READING_KEY),
    ("replica_readings", ("id",)),
    ("replica_readings", READING_KEY),
    ("connection_orders", ("id",)),
)

COMPACT_READINGS_SQL = f"""
SELECT meter_id, tm, {sql.INGESTED}, loaded_at, count(*) OVER same_time AS copies,
    count(DISTINCT ({sql.ALL_VALUES})) OVER same_time > 1 AS conflicting
FROM meter_readings WHERE tm IS NOT NULL
WINDOW same_time AS (PARTITION BY meter_id, tm)
QUALIFY row_number() OVER (same_time ORDER BY loaded_at, {sql.ascending(sql.ALL_VALUES)}) = 1
"""


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by meter and timestamp, adding copy counts and conflict flags."""
    table = create_working_copy(load_readings(spark, data_dir))
    quarantine_table = Table(spark, f"{table.path}_set_aside")
    upkeep.compact(table, quarantine_table)
    compacted_df = with_copy_counts(table.read(), quarantine_table.read())
    return compacted_df.select(
        *READING_KEY, *INGESTED_VALUES, "loaded_at", "copies", "conflicting"
    )


ADD_SURROGATE_KEY_SQL = """
SELECT meter_id, tm, id, 'A' || id AS uid, backfilled FROM (
    SELECT meter_id, tm, id, false AS backfilled FROM meter_readings WHERE id IS NOT NULL
    UNION ALL
    SELECT meter_id, tm, (SELECT coalesce(max(id), 0) FROM meter_readings)
        + row_number() OVER (ORDER BY tm NULLS LAST, meter_id), true
    FROM meter_readings WHERE id IS NULL
)
"""


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing IDs and return every reading with its `id` and `uid`."""
    table = create_working_copy(load_readings(spark, data_dir))
    report = upkeep.add_surrogate_key(table)
    is_backfilled = F.col("id") > report.numbered_after
    return table.read().select(
        *READING_KEY, "id", "uid", is_backfilled.alias("backfilled")
    )


VALIDATE_CANDIDATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{",".join(key)}' AS key_columns,
        (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table}) - coalesce(sum(n), 0)::BIGINT AS null_key_rows,
        count(*) FILTER (n > 1) AS duplicate_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
        count(*) = (SELECT count(*) FROM {table}) AS is_valid
    FROM (SELECT count(*) AS n FROM {table}
          WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)} GROUP BY {", ".join(key)})
    """ for table, key in CANDIDATE_KEYS)


def validate_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key is a valid primary key for its table."""
    return labelled(
        "table_name",
        (
            (name, validate_key(load(spark, data_dir, name), key))
            for name, key in CANDIDATE_KEYS
        ),
    )


DUPLICATE_READING_IDS_SQL = """
SELECT id, count(*) AS row_count, count(DISTINCT meter_id) AS meters FROM meter_readings
WHERE id IS NOT NULL GROUP BY id HAVING row_count > 1
"""


def duplicate_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reading IDs with the number of distinct meters for each."""
    readings_df = load_readings(spark, data_dir)
    return duplicate_keys(readings_df, ["id"], meters=F.count_distinct("meter_id"))


EXPORT_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (
    ORDER BY tm DESC NULLS FIRST, meter_id, net NULLS LAST, pwr NULLS LAST
) AS place, meter_id, tm, net, pwr
FROM meter_readings
"""


def export_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings, newest first, and return each with its row number in the export."""
    export_dir = new_workspace_path(spark, "export")
    upkeep.export_newest_first(load_readings(spark, data_dir), export_dir)
    return read_in_order(spark, export_dir).select("place", *READING_KEY, "net", "pwr")


_COUNTED = "tm, net, p1, p2, n1, n2"

ARCHIVE_OLD_READINGS_SQL = f"""
SELECT meter_id, {_COUNTED}, CASE
    WHEN tm IS NULL OR tm >= TIMESTAMPTZ '2022-10-28 00:00:00+00' THEN 'table'
    WHEN row_number() OVER ordered = 1 THEN 'table'
    WHEN row_number() OVER ordered = count(*) OVER hour AND rank() OVER ordered > 1 THEN 'table'
    ELSE 'archive'
END AS tier
FROM meter_readings
WINDOW hour AS (PARTITION BY meter_id, {sql.period("hour")}),
    ordered AS (hour ORDER BY {sql.ascending(_COUNTED)})
"""


def archive_old_readings(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Downsample old readings to each hour's first and last, and return every reading's tier."""
    table = create_working_copy(load_readings(spark, data_dir))
    archive = Table(spark, f"{table.path}_archive", table.version.layout)
    upkeep.archive(table, archive, before)
    tiers_df = labelled(
        "tier",
        [("table", table.rows()), ("archive", explode_duplicates(archive.rows()))],
    )
    return tiers_df.select(*READING_KEY, *COUNTERS, "tier")


_OFFERS_SQL = ", ".join(
    f"arg_min({sql.number(name)}, seq) FILTER ({sql.is_number(name)}) AS {name}"
    for name in DROPPED_VALUES
)

BACKFILL_DROPPED_FIELDS_SQL = f"""
SELECT meter_id, tm, {", ".join(f"coalesce(r.{n}, o.{n}) AS {n}" for n in DROPPED_VALUES)},
    {" + ".join(f"(r.{n} IS NULL AND o.{n} IS NOT NULL)::INT" for n in DROPPED_VALUES)} AS filled
FROM meter_readings r JOIN (
    SELECT meter_id, tm, {_OFFERS_SQL} FROM {sql.DECODED_POLLS} WHERE http_status = 200 GROUP BY ALL
) o USING (meter_id, tm)
WHERE filled > 0
"""


def backfill_dropped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill water, side-input and timestamp fields from raw polls; return the updated rows."""
    table = create_working_copy(load_readings(spark, data_dir))
    backfilled_df = upkeep.backfill(load(spark, data_dir, "meter_polls"), table)
    return backfilled_df.select(*READING_KEY, *DROPPED_VALUES, "filled")


INGEST_WITH_UPKEEP_STREAM_SQL = f"""
SELECT meter_id, {sql.period("day")}::DATE AS day, count(*) AS readings, count(*) AS ids,
    min(tm) AS first_tm, max(tm) AS last_tm
FROM (SELECT meter_id, tm FROM replica_readings UNION SELECT meter_id, tm FROM meter_readings
      UNION SELECT meter_id, tm FROM {sql.ACCEPTED_POLLS})
WHERE tm IS NOT NULL GROUP BY ALL
"""


def ingest_with_upkeep_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concurrently ingest, sync and compact the replica; return daily reading and ID counts."""
    table = create_working_copy(load_replica(spark, data_dir))
    primary_df = load_readings(spark, data_dir)
    checkpoint = new_workspace_path(spark, "checkpoint")
    with scratch_folder(spark) as landing_dir:
        write_landing_files(load(spark, data_dir, "meter_polls"), landing_dir)
        return run_ingest_with_maintenance(
            table, landing_dir, primary_df, checkpoint, "parquet"
        )

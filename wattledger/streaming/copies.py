"""Streaming jobs for a readings replica: copying, continuous sync and replication lag monitoring.

A matching reading may be years old, so the state needed is as large as the dataset itself. Each
batch therefore looks up its timestamps in stored tables instead of using a state store.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.periods import HOUR, elapsed_seconds, to_micros
from wattledger.jobs.readings import insert_readings
from wattledger.jobs.updates import consolidate, read_matching_rows
from wattledger.operators.copies import insertable, missing_rows
from wattledger.operators.groups import min_row_per_key
from wattledger.operators.ranges import filter_timestamped_readings
from wattledger.schema import INGESTED_VALUES, SURROGATE_KEYS, READING_KEY
from wattledger.session import run_in_parallel
from wattledger.sources.layout import DEFAULT_GRAIN, readings_layout
from wattledger.sources.table import Batch, Table
from wattledger.streaming.runner import for_each_batch

# Limits the file paths collected to the driver per batch. Remaining files go to later batches.
FILES_PER_BATCH = 10_000
# Drop a partition's superseded lag findings once more than this many batches have appended to it.
FOLD_AFTER = 64

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_copy(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the rows of Parquet files landing in `source` to the table at `target` exactly once.

    The schema is inferred from each batch's files, because a fixed schema would silently drop
    columns added by the publisher. If the table lacks a column, the stream fails with an error
    naming it. After `Table.add_column`, the stream can resume from the same batch.
    """

    def append_batch(files_df: DataFrame, batch: Batch) -> None:
        paths = [path for (path,) in files_df.collect()]
        df = spark.read.option("mergeSchema", True).parquet(*paths)
        Table(spark, target, readings_layout()).append(df, batch)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    new_files = (
        reader.option("maxFilesPerTrigger", FILES_PER_BATCH).load(source).select("path")
    )
    return for_each_batch(new_files, append_batch, checkpoint, every)


def start_sync(
    readings: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming readings whose meter and timestamp are not yet in the table at `target`.

    Duplicates are resolved by keeping the earliest loaded reading. Replays are idempotent, because
    the batch's rows are already in the target.
    """

    def append_missing(batch_df: DataFrame, _: Batch) -> None:
        table = Table(readings.sparkSession, target)
        existing_df = read_matching_rows(
            filter_timestamped_readings(batch_df), table, READING_KEY
        )
        missing_df = missing_rows(
            batch_df, existing_df, prefer=("loaded_at", *INGESTED_VALUES)
        )
        insert_readings(table, missing_df.drop("loaded_at"))

    insertable_df = insertable(readings, SURROGATE_KEYS)
    return for_each_batch(insertable_df, append_missing, checkpoint, every)


def start_lag_monitor(
    primary: DataFrame,
    replica: DataFrame,
    target: str,
    checkpoint: str,
    max_lag: timedelta = HOUR,
    folder_grain: str = DEFAULT_GRAIN,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of readings that are missing from the replica or exceeded `max_lag`.

    `<target>_arrivals` logs when the primary and the replica loaded each reading. Each batch
    re-evaluates its own keys against that log and appends new, corrected or retracted findings,
    so its cost scales with the batch size. Read the table with `read_lag_findings`.
    """
    spark = primary.sparkSession
    arrivals = filter_timestamped_readings(
        primary.selectExpr(*READING_KEY, "loaded_at AS primary_at")
    ).unionByName(
        filter_timestamped_readings(
            replica.selectExpr(*READING_KEY, "loaded_at AS replica_at")
        ),
        allowMissingColumns=True,
    )
    layout = readings_layout(folder_grain)
    findings = Table(spark, target, layout)
    log = Table(spark, f"{findings.path}_arrivals", layout).create(arrivals.schema)

    def exceeds_lag(struct_name: str) -> str:
        lag = f"unix_micros({struct_name}.replica_at) - unix_micros({struct_name}.primary_at)"
        return f"({struct_name}.primary_at IS NOT NULL AND ({lag} <= {to_micros(max_lag)}) IS NOT TRUE)"

    def min_load_times(condition: str) -> Column:
        columns = ("primary_at", "replica_at")
        return F.struct(
            *(F.expr(f"min({c}) FILTER (WHERE {condition}) AS {c}") for c in columns)
        )

    def update_findings(batch_df: DataFrame, batch: Batch) -> None:
        updates = (
            read_matching_rows(batch_df, log, READING_KEY)
            .withColumn("logged", F.lit(True))
            .unionByName(batch_df.withColumn("logged", F.lit(False)))
            .groupBy(*READING_KEY)
            .agg(
                min_load_times("logged").alias("old"),
                min_load_times("true").alias("new"),
            )
            .filter(f"new != old AND ({exceeds_lag('new')} OR {exceeds_lag('old')})")
            .selectExpr(*READING_KEY, "new.*", f"NOT {exceeds_lag('new')} AS withdrawn")
        )
        findings_folders, log_folders = run_in_parallel(
            spark,
            lambda: findings.create(updates.schema).stage(updates),
            lambda: log.stage(batch_df),
        )
        # Commit the log last: a replayed batch that is already logged would produce no findings.
        findings.commit(findings_folders, batch=batch)
        log.commit(log_folders, batch=batch)
        consolidate(findings, FOLD_AFTER, _get_active_findings)

    return for_each_batch(arrivals, update_findings, checkpoint, every)


def read_lag_findings(spark: SparkSession, path: str) -> DataFrame:
    """Return the active findings from `start_lag_monitor`, with their lag in whole seconds."""
    active_df = _get_active_findings(Table(spark, path).rows()).drop("withdrawn")
    return active_df.withColumn(
        "lag_seconds", elapsed_seconds("primary_at", "replica_at")
    )


def _get_active_findings(findings: DataFrame) -> DataFrame:
    """Return each reading's latest finding (the one with the earliest load times) unless retracted."""
    order = ["primary_at", "replica_at IS NULL", "replica_at"]
    return min_row_per_key(findings, READING_KEY, order).filter("NOT withdrawn")

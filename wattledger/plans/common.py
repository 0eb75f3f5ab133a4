"""Defaults and setup helpers shared across queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import Calendar, instant
from wattledger.jobs.summaries import StoredSummary
from wattledger.sources.folders import new_workspace_path
from wattledger.sources.layout import choose_partition_grain, readings_layout
from wattledger.sources.table import Table, create_or_replace_table

# Default `now` for queries, fixed to keep results reproducible.
NOW = datetime(2024, 11, 5, 12, tzinfo=timezone.utc)

# Time of the last full summary build, used by queries that refresh the summaries.
BUILT_AT = datetime(2024, 10, 20, tzinfo=timezone.utc)


def filter_loaded_before(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the readings loaded before `cutoff`, as a point-in-time view of the table."""
    return readings.filter(F.col("loaded_at") < instant(cutoff))


def create_working_copy(readings: DataFrame, target_dir: str | None = None) -> Table:
    """Copy the readings to a `meter_readings` table under `target_dir` for a job to modify."""
    target_dir = target_dir or new_workspace_path(readings.sparkSession, "copy")
    return create_or_replace_table(
        readings,
        f"{target_dir}/meter_readings",
        readings_layout(choose_partition_grain(readings)),
    )


def init_summary(readings: DataFrame, calendar: Calendar) -> StoredSummary:
    """Return an unbuilt `StoredSummary` for the readings at a new path in the shared directory."""
    spark = readings.sparkSession
    path = new_workspace_path(spark, f"{calendar.grain}-summary")
    return StoredSummary(
        spark, path, calendar, folder_grain=choose_partition_grain(readings)
    )


def build_summary(readings: DataFrame, calendar: Calendar) -> StoredSummary:
    """Build a summary of the readings and store it in the shared directory."""
    return init_summary(readings, calendar).build(readings)

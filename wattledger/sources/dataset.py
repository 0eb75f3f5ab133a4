"""Table loaders for a data directory with one `<table>.parquet` file or directory per table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import schema
from wattledger.sources.database import DatabaseTable
from wattledger.sources.folders import Folder
from wattledger.sources.layout import DEFAULT_GRAIN, readings_layout
from wattledger.sources.table import Table

SCHEMAS = {
    "meter_readings": schema.READINGS,
    "replica_readings": schema.KEYED_READINGS,
    "meter_polls": schema.POLLS,
    "connection_orders": schema.ORDERS,
    "node_a_records": schema.RECORDS,
    "node_b_records": schema.RECORDS,
    "record_changes": schema.CHANGES,
    "refresh_jobs": schema.REFRESH_JOBS,
    "refresh_runs": schema.REFRESH_RUNS,
}


def get_parquet_path(data_dir: str, name: str) -> str:
    """Return the path of a table stored as plain Parquet."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def open_table(
    spark: SparkSession,
    location: str,
    name: str,
    db_options: Mapping | None = None,
    partition_grain: str = DEFAULT_GRAIN,
) -> Table | DatabaseTable:
    """Open a readings table in a data directory, or at a JDBC URL using `db_options`."""
    if location.startswith("jdbc:"):
        return DatabaseTable(spark, location, **{"name": name, **(db_options or {})})
    return Table(
        spark, f"{location.rstrip('/')}/{name}", readings_layout(partition_grain)
    )


def read_table(
    spark: SparkSession, location: str, name: str, db_options: Mapping | None = None
) -> DataFrame:
    """Read a table with its stored schema, falling back to plain Parquet."""
    table = _find_existing_table(spark, location, name, db_options)
    return (
        table.read() if table else spark.read.parquet(get_parquet_path(location, name))
    )


def load(
    spark: SparkSession,
    location: str,
    name: str,
    db_options: Mapping | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read a table like `read_table`, applying the declared columns and types.

    `since` and `until` are pruning hints: rows outside the range may be omitted to avoid listing
    their partitions.
    """
    table = _find_existing_table(spark, location, name, db_options)
    if not table:
        return spark.read.schema(SCHEMAS[name]).parquet(
            get_parquet_path(location, name)
        )
    df = table.read(since, until)
    types = {column.name: column.dataType for column in df.schema}
    mismatched = [
        column for column in SCHEMAS[name] if types.get(column.name) != column.dataType
    ]
    return df.withColumns(
        {
            c.name: F.expr(c.name if c.name in types else "NULL").cast(c.dataType)
            for c in mismatched
        }
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the primary readings table."""
    return load(spark, data_dir, "meter_readings")


def load_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replica readings table."""
    return load(spark, data_dir, "replica_readings")


def _find_existing_table(
    spark: SparkSession, location: str, name: str, db_options: Mapping | None
) -> Table | DatabaseTable | None:
    """Return the stored or JDBC table, if any. Raise if a plain Parquet copy also exists."""
    table = open_table(spark, location, name, db_options)
    if isinstance(table, DatabaseTable):
        return table
    if table.exists and Folder(spark, location).has(f"{name}.parquet"):
        raise ValueError(
            f"{location} holds both {name} and {name}.parquet; keep one of them there"
        )
    return table if table.exists else None

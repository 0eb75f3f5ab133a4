"""Helpers for building small DataFrames and collecting results as plain Python values."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampType

from wattledger.schema import POLLS, READINGS


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema.

    Missing columns are null. Timestamps may be given as strings and decimals as plain numbers.
    """

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            at(value)
            if isinstance(value, str) and isinstance(data_type, TimestampType)
            else value
        )

    records = [
        {c.name: coerce_value(row.get(c.name), c.dataType) for c in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, columns: str, *rows: tuple, **defaults
) -> DataFrame:
    """Create a DataFrame from tuples matching `columns`, using `defaults` for other columns."""
    records = (
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def readings(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a readings DataFrame, defaulting to meter 1."""
    return create_df(
        spark, READINGS, columns, *rows, meter_id=1, loaded_at="2024-01-01"
    )


def create_polls_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a polls DataFrame, defaulting to successful responses from meter 1."""
    return create_df(
        spark,
        POLLS,
        columns,
        *rows,
        meter_id=1,
        http_status=200,
        polled_at="2024-01-01"
    )


def collect_in_order(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect rows as tuples in order, with decimals as floats and timestamps as UTC strings."""

    def normalise_value(value):
        if isinstance(value, Decimal):
            return float(value)
        if hasattr(value, "isoformat"):
            return (
                str(value)
                .removesuffix("+00:00")
                .removesuffix(":00")
                .removesuffix(" 00:00")
            )
        return value

    rows = df.select(*columns.split()).toArrow().to_pylist()
    return [tuple(normalise_value(value) for value in row.values()) for row in rows]


def values(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect rows with `collect_in_order` and sort them, nulls first."""
    return sorted(
        collect_in_order(df, columns), key=lambda row: [(v is not None, v) for v in row]
    )

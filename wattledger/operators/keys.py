"""Candidate key validation and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.session import get_shuffle_partitions

# Prefix that distinguishes one replica's ids from another's.
UID_PREFIX = "A"


def duplicate_keys(
    df: DataFrame, key: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with `row_count` and extra aggregates, ignoring keys with any null."""
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        df.filter(_key_not_null_sql(key))
        .groupBy(*key)
        .agg(F.expr("count(*) AS row_count"), *aggregates)
        .filter("row_count > 1")
    )


def validate_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Report in one row whether `key` is a valid primary key, with null and duplicate counts."""
    key_not_null = _key_not_null_sql(key)
    return (
        df.groupBy(*key)
        .agg(F.expr("count(*) AS _rows"))
        .agg(
            F.lit(",".join(key)).alias("key_columns"),
            F.expr("nvl(sum(_rows), 0) AS row_count"),
            F.expr(f"nvl(sum(if({key_not_null}, 0, _rows)), 0) AS null_key_rows"),
            F.expr(f"count_if({key_not_null} AND _rows > 1) AS duplicate_keys"),
            F.expr(f"nvl(sum(if({key_not_null}, _rows - 1, 0)), 0) AS surplus_rows"),
        )
        .selectExpr("*", "null_key_rows = 0 AND duplicate_keys = 0 AS is_valid")
    )


def with_new_ids(df: DataFrame, key: Sequence[str], after: int) -> DataFrame:
    """Assign each row a unique `id` greater than `after`, without a global count or sort.

    Rows are hashed into buckets by their unique `key`, and ids are interleaved across buckets.
    The ids are nearly contiguous and are deterministic across task retries.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key), num_buckets))
        .withColumn("id", row_index * num_buckets + F.col("_lane") + (after + 1))
        .drop("_lane")
    )


def with_uid(df: DataFrame, prefix: str = UID_PREFIX) -> DataFrame:
    """Add `uid` by concatenating `prefix` and `id`. It is null when `id` is null."""
    return df.withColumn("uid", F.concat(F.lit(prefix), F.col("id").cast("string")))


def _key_not_null_sql(key: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in key)

"""Approximate distinct counts of readings and meters using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_MONTHS
from wattledger.operators.ranges import filter_timestamped_readings

# 2**14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KiB.
HLL_PRECISION = 14

# Each task that scans part of a month produces a partial sketch. Pre-aggregate these into this
# many groups so that the month's single reduce task does not have to read them all.
MERGE_GROUPS = 512


def build_monthly_sketches(readings: DataFrame, copy_name: str) -> DataFrame:
    """Build a row count and reading and meter sketches per UTC month, labelled with `copy_name`."""
    return (
        filter_timestamped_readings(readings)
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(UTC_MONTHS.period_of("tm").alias("month"), "group")
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg(F.xxhash64("meter_id", "tm"), HLL_PRECISION).alias(
                "readings"
            ),
            F.hll_sketch_agg("meter_id", HLL_PRECISION).alias("meters"),
        )
        .groupBy("month")
        .agg(*_sketch_merge_aggregates())
        .withColumn("copy", F.lit(copy_name))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings and meters per copy and month, using only the sketches.

    Includes rollups across copies ('both') and across months ('all').
    """
    return (
        sketches.withColumn("scope", F.expr("explode(array(copy, 'both'))"))
        .withColumn(
            "period", F.expr("explode(array(substring_index(month, '-', 2), 'all'))")
        )
        .groupBy("scope", "period")
        .agg(*_sketch_merge_aggregates())
        .selectExpr(
            "scope",
            "period",
            "row_count",
            "hll_sketch_estimate(readings) AS readings_estimate",
            "hll_sketch_estimate(meters) AS meters_estimate",
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("readings").alias("readings"),
        F.hll_union_agg("meters").alias("meters"),
    ]

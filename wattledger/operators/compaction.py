"""Deduplication and downsampling of readings, with tracking of the removed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import HOUR, interval_start
from wattledger.operators.groups import min_row_per_key
from wattledger.operators.ranges import filter_timestamped_readings
from wattledger.operators.summaries import READING_ORDER
from wattledger.schema import READING_KEY, VALUES
from wattledger.session import get_shuffle_partitions

_COPIES_PER_STEP = 100_000


def first_loaded(readings: DataFrame) -> DataFrame:
    """Keep the earliest-loaded row per meter and timestamp, breaking ties by lowest values."""
    return min_row_per_key(
        filter_timestamped_readings(readings), READING_KEY, ["loaded_at", *VALUES]
    )


def get_hourly_first_and_last(readings: DataFrame) -> DataFrame:
    """Return the first and last full row per meter and UTC hour, or a single row if they tie."""
    sort_fields = ", ".join(
        [*READING_ORDER, *(c for c in readings.columns if c not in READING_ORDER)]
    )
    is_tie = " AND ".join(f"first.{name} <=> last.{name}" for name in READING_ORDER)
    return (
        filter_timestamped_readings(readings)
        .groupBy(interval_start("tm", HOUR), "meter_id")
        .agg(
            F.expr(f"min(struct({sort_fields})) AS first"),
            F.expr(f"max(struct({sort_fields})) AS last"),
        )
        .selectExpr(f"inline(if({is_tie}, array(first), array(first, last)))")
        .select(*readings.columns)
    )


def surplus(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the multiset difference of `readings` minus `kept`.

    Identical rows are counted in `copies`; `exceptAll` would emit them all from a single task.
    """
    return (
        readings.selectExpr("*", "1 AS _weight")
        .union(kept.selectExpr(*readings.columns, "-1"))
        .groupBy(*readings.columns)
        .agg(F.expr("sum(_weight) AS copies"))
        .filter("copies > 0")
    )


def explode_duplicates(surplus_df: DataFrame) -> DataFrame:
    """Expand each row of a `surplus` result into `copies` rows, spreading the work across tasks."""
    chunk_size = _COPIES_PER_STEP
    return (
        surplus_df.withColumn(
            "_done", F.expr(f"explode(sequence(0L, copies - 1, {chunk_size}))")
        )
        .repartition(get_shuffle_partitions(surplus_df.sparkSession))
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1L, least(copies - _done, {chunk_size})))"),
        )
        .drop("copies", "_done", "_copy")
    )


def with_copy_counts(compacted_df: DataFrame, surplus_df: DataFrame) -> DataFrame:
    """Add each compacted row's original number of `copies` and whether they were `conflicting`."""
    values_struct = f"struct({', '.join(VALUES)})"
    duplicate_stats = surplus_df.groupBy(*READING_KEY).agg(
        F.expr("sum(copies) AS _others"),
        F.expr(f"min({values_struct}) AS _least"),
        F.expr(f"max({values_struct}) AS _greatest"),
    )
    return compacted_df.join(duplicate_stats, list(READING_KEY), "left").selectExpr(
        *compacted_df.columns,
        "1 + nvl(_others, 0) AS copies",
        f"(_least != {values_struct} OR _greatest != {values_struct}) IS TRUE AS conflicting",
    )

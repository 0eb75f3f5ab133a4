"""Write globally sorted Parquet files and read them back with global row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.session import get_shuffle_partitions

# Spark pads part-file numbers to five digits; beyond that, names no longer sort in numeric order.
MAX_FILES = 100_000


def write_in_order(df: DataFrame, sort_keys: Sequence[Column], path: str) -> None:
    """Write a new Parquet directory whose rows are globally sorted when read in file name order."""
    num_files = min(get_shuffle_partitions(df.sparkSession), MAX_FILES)
    # Break ties by source partition ID so that a skewed sort key can span several files.
    sorted_df = (
        df.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(num_files, *sort_keys, "_task")
        .drop("_task")
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_in_order`, adding a consecutive 1-based row number as `place`."""
    df = spark.read.parquet(path).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # The window and the broadcast process one row per file, so at most MAX_FILES rows.
    running_window = Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        df.groupBy("_file")
        .agg(F.expr("count(*) AS _rows"))
        .select(
            "_file",
            (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_offset"),
        )
    )
    return (
        df.join(F.broadcast(offsets_df), "_file")
        .withColumn("place", F.expr("_offset + _index + 1"))
        .drop("_file", "_index", "_offset")
    )

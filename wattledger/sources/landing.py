"""Readers and writers for landing directories, where new data arrives as JSON Lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.schema import POLLS

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def write_landing_files(
    df: DataFrame, landing_dir: str, file_format: str = "parquet"
) -> None:
    """Append a DataFrame to a landing directory as new files."""
    writer = df.write.mode("append").format(file_format)
    writer.option("timestampFormat", _MICROSECOND_TIMESTAMP_FORMAT).save(landing_dir)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Read a landing directory as a stream, with at most `max_files` files per micro-batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)


def read_polls(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "json",
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read poll responses. Corrupt records get a null `meter_id` and the raw line as `body`."""
    schema = StructType(POLLS.fields[:]).add("_corrupt_record", "string")
    if streaming:
        raw_df = read_landing_stream(spark, landing_dir, schema, file_format, max_files)
    else:
        raw_df = spark.read.schema(schema).format(file_format).load(landing_dir)
    return raw_df.withColumns(
        {
            "meter_id": F.expr("nvl2(_corrupt_record, NULL, meter_id)"),
            "body": F.coalesce("_corrupt_record", "body"),
        }
    ).drop("_corrupt_record")

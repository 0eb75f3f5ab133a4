"""Partitioning and within-file sort order for stored tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS, Calendar

DEFAULT_GRAIN = "month"

# Minimum table size that justifies partitioning at each grain.
LEAST_BYTES = {"day": 2**39, "month": 2**34, "year": 0}

# Below this size, Spark estimates that opening a file costs more than reading it.
SMALL_FILE_BYTES = 2**22

BUCKET_BYTES = 2**27
DEFAULT_BUCKETS, MAX_BUCKETS = 64, 8192

# Spark's size estimate defaults to exabytes for sources without statistics, such as JDBC.
_UNKNOWN_SIZE = 2**60


@dataclass(frozen=True)
class Layout:
    """Partitioning by the UTC period of `column` if `grain` is set, or its hash if `buckets` is.

    Without a column the table has a single partition. Within a period's files, rows are sorted by
    day and then by `order`, so a filter on a few days prunes most of a month's row groups.
    """

    column: str | None = None
    grain: str | None = None
    buckets: int | None = None
    order: tuple[str, ...] = ()

    @property
    def partition_column(self) -> str:
        """The name of the partition column, such as `tm_month`."""
        return f"{self.column}_{self.grain}" if self.grain else "bucket"

    @property
    def partition_type(self) -> str:
        """The data type of the partition column."""
        return "date" if self.grain else "integer"

    def partition(self) -> Column:
        """Return the expression that computes each row's partition value."""
        if self.grain:
            return Calendar(self.grain).period_of(self.column)
        if self.buckets:
            return F.expr(f"int(pmod(xxhash64({self.column}), {self.buckets}))")
        return F.lit(0)

    def arrange(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance rows by day or bucket, or evenly if neither applies, and sort them for writing.

        Adaptive query execution coalesces small days and splits large ones, so files stay near the
        advisory partition size regardless of skew. The additional rows in `prepartitioned_df` are
        already well distributed and are unioned in without a shuffle.
        """
        if self.grain:
            group_key = UTC_DAYS.period_of(self.column)
        else:
            group_key = self.partition() if self.buckets else F.lit(0)
        layout_columns = {self.partition_column: self.partition(), "_group": group_key}
        rebalance_keys = ["_group"] if self.column else df.columns
        balanced_df = df.withColumns(layout_columns).hint("rebalance", *rebalance_keys)
        if prepartitioned_df is not None:
            balanced_df = prepartitioned_df.withColumns(layout_columns).unionByName(
                balanced_df
            )
        sorted_df = balanced_df.sortWithinPartitions(
            self.partition_column, "_group", *self.order
        )
        return sorted_df.drop("_group")


def readings_layout(grain: str = DEFAULT_GRAIN) -> Layout:
    """Return a layout that partitions readings by day, month or year."""
    return Layout("tm", grain, order=("meter_id", "tm"))


def choose_partition_grain(readings_df: DataFrame) -> str:
    """Choose the finest grain that still yields large files, assuming several years of readings."""
    size = estimate_size_bytes(readings_df)
    if size is None:
        return DEFAULT_GRAIN
    return next(grain for grain, min_bytes in LEAST_BYTES.items() if size >= min_bytes)


def hash_bucket_layout(df: DataFrame, key: str) -> Layout:
    """Return a layout hash-partitioned by `key`, sized for one large file per bucket."""
    size = estimate_size_bytes(df)
    num_buckets = (
        DEFAULT_BUCKETS if size is None else min(1 + size // BUCKET_BYTES, MAX_BUCKETS)
    )
    return Layout(key, buckets=num_buckets, order=(key,))


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's size estimate without running a job, or None if it is unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < _UNKNOWN_SIZE else None

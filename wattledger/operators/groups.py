"""Per-group row and value selection. All operators aggregate map-side, so they tolerate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_first_and_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute `first_x` and `last_x` per group for each `order` column, plus any extra aggregates.

    The first and last rows are the minimum and maximum over all `order` columns, nulls first.
    The result is therefore deterministic when timestamps tie, and null values are preserved.
    """
    return (
        df.withColumn("_row", F.expr(f"struct({', '.join(order)})"))
        .groupBy(*keys)
        .agg(
            F.expr("min(_row) AS first"),
            F.expr("max(_row) AS last"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            *keys,
            *(
                f"{prefix}.{name} AS {prefix}_{name}"
                for name in order
                for prefix in ("first", "last")
            ),
            *extra_aggs,
        )
    )


def get_order_columns(aggregated_df: DataFrame) -> list[str]:
    """Infer the `order` columns from an `aggregate_first_and_last` result."""
    return [
        name.removeprefix("first_")
        for name in aggregated_df.columns
        if name.startswith("first_")
    ]


def merge_first_and_last(
    partials_df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Merge partial `aggregate_first_and_last` results as if computed over their combined input."""
    order = get_order_columns(partials_df)
    first_fields, last_fields = (
        ", ".join(f"{prefix}_{name}" for name in order) for prefix in ("first", "last")
    )
    return (
        partials_df.groupBy(*keys)
        .agg(
            F.expr(f"min(struct({first_fields})) AS first"),
            F.expr(f"max(struct({last_fields})) AS last"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            *keys,
            *(
                f"{prefix}.{prefix}_{name}"
                for name in order
                for prefix in ("first", "last")
            ),
            *extra_aggs,
        )
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key by the SQL expressions in `order`, then by other columns."""
    return _select_row_per_key(df, keys, order, "min")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by `order`, then by other columns. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order, "max")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    sort_fields = [
        *order,
        *(name for name in columns if name not in keys and name not in order),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"{agg_func}(struct({', '.join(sort_fields)})) AS _row"))
        .selectExpr(*(name if name in keys else f"_row.{name}" for name in columns))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, **extra_aggs: Column
) -> DataFrame:
    """Compute `median_<column>` per group for a non-null column, plus any extra aggregates.

    Rows are pre-aggregated by value, so the remaining work per group scales with its distinct
    values rather than its row count. `extra_aggs` run over one row per value, with its `count`.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lower_median = f"min(if(2 * _reached >= _total, {column}, NULL))"
    upper_median = f"min(if(2 * _reached > _total, {column}, NULL))"
    return (
        df.groupBy(*keys, column)
        .count()
        .withColumn("_reached", F.sum("count").over(cumulative_window))
        .withColumn("_total", F.sum("count").over(group_window))
        .groupBy(*keys)
        .agg(
            F.expr(f"(double({lower_median}) + {upper_median}) / 2 AS median_{column}"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, or overall without keys, ranked from 1 in `place`.

    Spark applies the limit within each task before the shuffle, so full groups are never shuffled.
    """
    if not keys:
        df = df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)

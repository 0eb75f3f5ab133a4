"""Column expressions shared by several operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitise_text(text_column: str) -> Column:
    """Make text safe for Python UDFs: replace invalid UTF-8 and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text_column), F.lit(""))


def is_finite(vector_column: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    return F.forall(vector_column, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def evaluate_once(value: Column) -> Column:
    """Stop the optimizer from inlining an expensive column into later filters and projections."""
    return F.explode(F.array(value))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, evaluate_once(struct_expr))
    names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_column)[name] for name in names}
    ).drop(temp_column)

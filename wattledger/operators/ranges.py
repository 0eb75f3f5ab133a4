"""Time range filters that support predicate pushdown, and date spines that expose empty periods."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import GRAINS, Calendar, to_utc, instant


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null timestamp; the rest cannot be assigned to a period."""
    return readings.filter("tm IS NOT NULL")


def filter_null_timestamp_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a null timestamp, which stored tables keep in a separate partition."""
    time_columns = {"tm", *(f"tm_{grain}" for grain in GRAINS)} & set(readings.columns)
    return readings.filter(
        " AND ".join(f"{name} IS NULL" for name in sorted(time_columns))
    )


def filter_time_range(
    df: DataFrame,
    column: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter rows to the half-open range [`start`, `end`). Either bound may be omitted.

    The column is compared directly with timestamp literals, allowing Parquet predicate pushdown.
    If a partition column such as `tm_month` is present, it is also filtered for partition pruning.
    """
    columns = df.columns
    partition_calendars = {
        f"{column}_{g}": Calendar(g) for g in GRAINS if f"{column}_{g}" in columns
    }
    if start is not None:
        df = df.filter(F.col(column) >= instant(start))
        for name, calendar in partition_calendars.items():
            df = df.filter(f"{name} >= DATE '{calendar.period_at(start)}'")
    if end is not None:
        df = df.filter(F.col(column) < instant(end))
        for name, calendar in partition_calendars.items():
            last_period = calendar.period_at(to_utc(end) - timedelta.resolution)
            df = df.filter(f"{name} <= DATE '{last_period}'")
    return df


def between(df: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    """Filter rows to a dashboard time range, inclusive of both bounds."""
    return filter_time_range(df, column, start, to_utc(end) + timedelta.resolution)


def filter_trailing_window(
    readings: DataFrame, now: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return readings since `now - lookback`, with no upper bound to allow for clock skew."""
    return filter_time_range(readings, "tm", to_utc(now) - lookback)


def period_spine(calendar: Calendar, first: date, last: date) -> Column:
    """Build an array of periods from `first` to `last` inclusive; empty if `first > last`."""
    return _build_spine(f"DATE '{first}'", f"DATE '{last}'", calendar.grain)


def hour_spine(start: datetime, end: datetime) -> Column:
    """Build an array of the UTC hours that overlap a range, as `TIMESTAMP_NTZ` values."""
    first_sql, last_sql = (
        f"TIMESTAMP_NTZ '{to_utc(bound):%Y-%m-%d %H}:00:00'" for bound in (start, end)
    )
    return _build_spine(first_sql, last_sql, "hour")


def join_to_spine(
    facts: DataFrame, series_keys: DataFrame, period_column: str, spine: Column
) -> DataFrame:
    """Left-join facts onto every combination of series and spine period, with nulls for gaps.

    The facts are pre-aggregated and equi-joined, so raw rows are never joined to the spine.
    """
    grid = series_keys.withColumn(period_column, F.explode(spine))
    return grid.join(facts, grid.columns, "left")


def _build_spine(first_sql: str, last_sql: str, unit: str) -> Column:
    return F.expr(
        f"if({first_sql} <= {last_sql}, sequence({first_sql}, {last_sql}, INTERVAL 1 {unit}), array())"
    )

"""Queries for the dashboard panels.

`now` is the reference time, and `time` is wall-clock time in the report's time zone. Panels that
include meters with no readings in the range get the meter list by scanning the `meter_id` column.
Pass `meters`, a DataFrame with one row per `meter_id`, to skip that scan or report on a subset.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.counters import (
    ENERGY_TYPE,
    delta,
    exported_energy,
    imported_energy,
    null_safe_delta,
    net_consumption,
)
from wattledger.functions.periods import (
    LOCAL_ZONE,
    UTC,
    Calendar,
    interval_start,
    to_local_time,
)
from wattledger.operators.groups import get_order_columns
from wattledger.operators.ranges import (
    between,
    hour_spine,
    filter_time_range,
    join_to_spine,
    period_spine,
)
from wattledger.operators.summaries import READING_ORDER, aggregate_period_boundaries
from wattledger.schema import EXPORT_REGISTERS, IMPORT_REGISTERS, REGISTERS

# Reference year for the overlay's shared time axis. It is a leap year so that day 366 is valid.
OVERLAY_YEAR = 2000


def get_boundary_readings(
    readings: DataFrame,
    calendar: Calendar,
    first_period: date,
    last_period: date,
    meters: DataFrame | None = None,
    order_cols: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Return each meter's first and last reading per period in a range, null for empty periods."""
    if meters is None:
        meters = readings.select("meter_id").distinct()
    readings_in_range = filter_time_range(
        readings, "tm", calendar.start(first_period), calendar.end(last_period)
    )
    boundaries = aggregate_period_boundaries(readings_in_range, calendar, order_cols)
    return join_to_spine(
        boundaries, meters, "period", period_spine(calendar, first_period, last_period)
    )


def get_current_year_month_range(
    now: datetime, zone: str
) -> tuple[Calendar, date, date]:
    """Return a monthly calendar for `zone` and the first and last month of the current year."""
    calendar = Calendar("month", zone)
    year = calendar.period_at(now).year
    return calendar, date(year, 1, 1), date(year, 12, 1)


def get_month_boundary_readings(
    readings: DataFrame,
    now: datetime,
    zone: str = LOCAL_ZONE,
    meters: DataFrame | None = None,
) -> DataFrame:
    """Return each meter's first and last reading for each month of the current year."""
    boundaries = get_boundary_readings(
        readings, *get_current_year_month_range(now, zone), meters, ("tm", "net", "pwr")
    )
    return boundaries.selectExpr(
        "meter_id",
        "CAST(period AS timestamp_ntz) AS month",
        "first_tm AS min_ts",
        "last_tm AS max_ts",
        "first_net",
        "first_pwr",
        "last_net",
        "last_pwr",
    )


def year_by_month(
    readings: DataFrame, now: datetime, zone: str = UTC, meters: DataFrame | None = None
) -> DataFrame:
    """Return the net counter and usage per register for all twelve months of the current year."""
    return _compute_monthly_totals(
        get_boundary_readings(
            readings, *get_current_year_month_range(now, zone), meters
        )
    )


def two_years_by_month(
    readings: DataFrame, now: datetime, zone: str = UTC, meters: DataFrame | None = None
) -> DataFrame:
    """Return the `year_by_month` metrics from January of last year through the current month."""
    calendar = Calendar("month", zone)
    current_month = calendar.period_at(now)
    first_month = date(current_month.year - 1, 1, 1)
    return _compute_monthly_totals(
        get_boundary_readings(readings, calendar, first_month, current_month, meters)
    )


def year_by_month_signed(
    readings: DataFrame, now: datetime, zone: str = UTC, meters: DataFrame | None = None
) -> DataFrame:
    """Return this year's monthly usage per register, with export negated for a stacked chart."""
    return _select_panel_columns(
        get_boundary_readings(
            readings, *get_current_year_month_range(now, zone), meters
        ),
        *_signed_register_deltas(),
    )


def get_recent_daily_usage(
    readings: DataFrame,
    now: datetime,
    zone: str = LOCAL_ZONE,
    days: int = 14,
    meters: DataFrame | None = None,
) -> DataFrame:
    """Return signed daily register usage and import/export totals for `days` days through today."""
    calendar = Calendar("day", zone)
    today = calendar.period_at(now)
    boundaries = get_boundary_readings(
        readings, calendar, calendar.shift(today, 1 - days), today, meters
    )
    return _select_panel_columns(
        boundaries,
        *_signed_register_deltas(),
        imported_energy().alias("pos"),
        (-exported_energy()).alias("neg"),
    )


def get_current_period_usage(
    readings: DataFrame,
    calendar: Calendar,
    now: datetime,
    meters: DataFrame | None = None,
    order_cols: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Return each meter's import and export for the entire day or month containing `now`.

    Meters with no readings in the period get zeros.
    """
    period = calendar.period_at(now)
    return _select_energy_flows(
        get_boundary_readings(readings, calendar, period, period, meters, order_cols),
        _period_timestamp(),
    )


def build_daily_usage_report(
    daily_summary: DataFrame,
    readings: DataFrame,
    now: datetime,
    zone: str = LOCAL_ZONE,
    days: int = 21,
    meters: DataFrame | None = None,
) -> DataFrame:
    """Return daily import and export, using the summary for past days and raw readings for today.

    The summary keeps its own time zone. In a local-time report, UTC days are labelled 01:00 or
    02:00 and overlap the start of today. A summary in the report's time zone avoids both issues.
    """
    calendar = Calendar("day", zone)
    first_day = calendar.shift(calendar.period_at(now), -days)
    return _union_stored_and_live_usage(
        daily_summary, readings, calendar, first_day, now, meters
    )


def build_monthly_usage_report(
    monthly_summary: DataFrame,
    readings: DataFrame,
    now: datetime,
    zone: str = UTC,
    meters: DataFrame | None = None,
) -> DataFrame:
    """Return monthly import and export since January of last year.

    Past months come from the summary, and the current month is computed from raw readings.
    """
    calendar = Calendar("month", zone)
    first_month = date(calendar.period_at(now).year - 1, 1, 1)
    return _union_stored_and_live_usage(
        monthly_summary, readings, calendar, first_month, now, meters
    )


def get_overlay_start(
    now: datetime, zone: str = UTC, lookback_years: int = 5
) -> datetime:
    """Return the start of 1 January, `lookback_years` years before the current year."""
    calendar = Calendar("year", zone)
    return calendar.start(calendar.shift(calendar.period_at(now), -lookback_years))


def compute_daily_net_usage(
    daily_summary: DataFrame, now: datetime, zone: str = UTC, lookback_years: int = 5
) -> DataFrame:
    """Compute daily net usage, with year and day-of-year columns.

    Covers the current year and the previous `lookback_years` years.
    """
    recent_summary = filter_time_range(
        daily_summary, "day", get_overlay_start(now, zone, lookback_years)
    )
    day = Calendar("day", zone).period_of("day")
    return recent_summary.select(
        "meter_id",
        day.alias("day"),
        F.year(day).alias("year"),
        F.dayofyear(day).alias("doy"),
        net_consumption().alias("net_kwh"),
    )


def add_year_to_date_usage(daily_net_usage: DataFrame) -> DataFrame:
    """Add `cumulative_kwh`, a year-to-date total, to the output of `compute_daily_net_usage`."""
    ytd_window = (
        Window.partitionBy("meter_id", "year")
        .orderBy("doy")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_net_usage.withColumn(
        "cumulative_kwh", F.sum("net_kwh").over(ytd_window).cast(ENERGY_TYPE)
    )


def build_year_overlay(
    daily_summary: DataFrame, now: datetime, zone: str = UTC, lookback_years: int = 5
) -> DataFrame:
    """Return each year's cumulative net usage on one axis, aligned by day of year, not by date."""
    return (
        add_year_to_date_usage(
            compute_daily_net_usage(daily_summary, now, zone, lookback_years)
        )
        .selectExpr(
            "meter_id",
            "string(year) AS metric",
            f"CAST(date_add(DATE '{OVERLAY_YEAR}-01-01', doy - 1) AS timestamp_ntz) AS time",
            "cumulative_kwh AS value",
        )
        .orderBy("meter_id", "metric", "time")
    )


def compute_average_power(
    readings: DataFrame, start: datetime, end: datetime, interval: timedelta
) -> DataFrame:
    """Compute unweighted mean power per meter and fixed interval. Gaps are not filled."""
    return (
        between(readings, "tm", start, end)
        .groupBy("meter_id", interval_start("tm", interval).alias("time"))
        .agg(F.avg("pwr").alias("value"))
    )


def count_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Count orders with a non-null id by hour, status and type. Supports streaming DataFrames."""
    return (
        orders.groupBy(F.window("created", "1 hour"), "status_name", "order_type")
        .agg(F.count("id").alias("number"))
        .selectExpr("window.start AS hour_start", "status_name", "order_type", "number")
    )


def build_hourly_order_grid(
    orders: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return order counts for every hour in a range and every (status, type) pair seen in it.

    Pairs with a null status or type are included but always show zero, since null join keys
    never match.
    """
    orders_in_range = between(orders, "created", start, end)
    counts = count_orders_by_hour(orders_in_range).withColumn(
        "time", to_local_time("hour_start")
    )
    status_type_pairs = orders_in_range.select("status_name", "order_type").distinct()
    return (
        join_to_spine(counts, status_type_pairs, "time", hour_spine(start, end))
        .selectExpr(
            "time",
            "status_name AS status",
            "order_type AS category",
            "nvl(number, 0) AS number",
        )
        .orderBy("time", F.asc_nulls_last("status"), F.asc_nulls_last("category"))
    )


def _union_stored_and_live_usage(
    summary: DataFrame,
    readings: DataFrame,
    calendar: Calendar,
    first_period: date,
    now: datetime,
    meters: DataFrame | None,
) -> DataFrame:
    current_start = calendar.start(calendar.period_at(now))
    summary_in_range = filter_time_range(
        summary, calendar.grain, calendar.start(first_period), current_start
    )
    stored_usage = _select_energy_flows(
        summary_in_range, to_local_time(calendar.grain, calendar.zone)
    )
    live_usage = get_current_period_usage(
        readings, calendar, now, meters, get_order_columns(summary)
    )
    return stored_usage.unionByName(live_usage).orderBy("meter_id", "time")


def _select_energy_flows(boundaries: DataFrame, time_col: Column) -> DataFrame:
    return boundaries.select(
        "meter_id",
        time_col.alias("time"),
        imported_energy().alias("from_net"),
        (-exported_energy()).alias("to_net"),
    )


def _compute_monthly_totals(boundaries: DataFrame) -> DataFrame:
    return _select_panel_columns(
        boundaries,
        F.col("first_net").alias("min_net"),
        F.col("last_net").alias("max_net"),
        delta("net").alias("total"),
        *(null_safe_delta(register).alias(register) for register in REGISTERS),
    )


def _signed_register_deltas() -> list[Column]:
    import_deltas = [
        null_safe_delta(register).alias(register) for register in IMPORT_REGISTERS
    ]
    return import_deltas + [
        (-null_safe_delta(register)).alias(register) for register in EXPORT_REGISTERS
    ]


def _select_panel_columns(boundaries: DataFrame, *measures: Column) -> DataFrame:
    panel = boundaries.select("meter_id", _period_timestamp().alias("time"), *measures)
    return panel.orderBy("meter_id", "time")


def _period_timestamp() -> Column:
    return F.col("period").cast("timestamp_ntz")

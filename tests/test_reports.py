"""Tests for dashboard panels against hand-calculated results."""

from datetime import timedelta

import pytest

from tests.rows import at, create_df, collect_in_order, readings, values
from wattledger.functions.periods import LOCAL_ZONE, UTC_DAYS, Calendar
from wattledger.operators import reports
from wattledger.operators.ranges import filter_trailing_window
from wattledger.operators.summaries import add_energy_balance, summarize_readings
from wattledger.schema import ORDERS

LOCAL_DAYS = Calendar("day", LOCAL_ZONE)


@pytest.fixture(scope="module")
def meter(spark):
    """Return one meter's readings with a 23-hour day, a gap, a boundary null and a counter reset."""
    df = readings(
        spark,
        "tm p1 p2 n1 n2",
        ("2024-03-29 23:00:00", 100, 200, 10, 20),
        ("2024-03-29 23:00:00", 100, 200, 10, 20),
        ("2024-03-30 12:00:00", 102, 200, 11.5, 20),
        ("2024-03-30 22:59:50", 105, 200.5, 12, 20),
        ("2024-03-30 23:00:00", 105.001, 200.5, 12, 20),
        ("2024-03-31 21:59:50", 109.001, 201.5, 14, 20.25),
        ("2024-03-31 22:00:00", 109.002, 201.5, 14, 20.25),
        ("2024-04-03 06:00:00", None, 210, 15, 22),
        ("2024-04-03 09:00:00", 115, 211, 15, 23),
        ("2024-04-03 18:00:00", 116, 213, 15, 25),
        ("2024-04-04 06:00:00", 117, 214, 15, 25),
        ("2024-04-04 18:00:00", 0.5, 1, 0, 0),
    )
    return df.withColumn("net", df.p1 + df.p2 - df.n1 - df.n2)


def test_recent_daily_usage_fills_gaps_and_preserves_counter_resets(meter):
    panel_df = reports.get_recent_daily_usage(meter, at("2024-04-04 20:00"), days=6)
    assert collect_in_order(panel_df, "time pos neg") == [
        ("2024-03-30", 5.5, -2),
        ("2024-03-31", 5, -2.25),
        ("2024-04-01", 0, 0),
        ("2024-04-02", 0, 0),
        ("2024-04-03", 3, -3),
        ("2024-04-04", -329.5, 40),
    ]


def test_energy_balance_propagates_null_at_day_boundary(meter):
    assert values(
        add_energy_balance(summarize_readings(meter, LOCAL_DAYS), "day"),
        "day net_import",
    ) == [
        ("2024-03-29 23:00", 5.5),
        ("2024-03-30 23:00", 5),
        ("2024-03-31 22:00", 0),
        ("2024-04-02 22:00", None),
        ("2024-04-03 22:00", -329.5),
    ]


def test_monthly_usage_includes_counter_deltas_between_days(meter):
    monthly_rows = collect_in_order(
        reports.year_by_month(meter, at("2024-04-04"), LOCAL_ZONE)
    )
    assert len(monthly_rows) == 12
    assert monthly_rows[2] == (
        1,
        "2024-03-01",
        270,
        276.251,
        6.251,
        9.001,
        1.5,
        4,
        0.25,
    )
    assert monthly_rows[11] == (1, "2024-12-01", None, None, None, 0, 0, 0, 0)


def test_year_boundary_uses_report_time_zone(meter):
    now = at("2024-12-31 23:30")
    assert reports.two_years_by_month(meter, now).count() == 24
    assert reports.two_years_by_month(meter, now, LOCAL_ZONE).count() == 13


def test_local_report_labels_utc_days_in_local_time(meter):
    panel_df = reports.build_daily_usage_report(
        summarize_readings(meter, UTC_DAYS), meter, at("2024-03-31 12:00")
    )
    assert collect_in_order(panel_df, "time from_net to_net") == [
        ("2024-03-29 01:00", 0, 0),
        ("2024-03-30 01:00", 3.501, -0.5),
        ("2024-03-31", 5, -2.25),
    ]


def test_daily_report_uses_summary_for_history_and_readings_for_today(meter):
    stale_summary_df = summarize_readings(meter.filter("p1 <= 102"), LOCAL_DAYS)
    panel_df = reports.build_daily_usage_report(
        stale_summary_df, meter, at("2024-03-31 12:00")
    )
    assert collect_in_order(panel_df, "time from_net") == [
        ("2024-03-30", 2),
        ("2024-03-31", 5),
    ]


def test_current_usage_zero_fills_inactive_and_requested_meters(spark, meter):
    now = at("2024-04-02 12:00")
    assert values(reports.get_current_period_usage(meter, LOCAL_DAYS, now)) == [
        (1, "2024-04-02", 0, 0)
    ]
    meters_df = spark.sql("SELECT 9L AS meter_id")
    assert values(
        reports.get_current_period_usage(meter, LOCAL_DAYS, now, meters_df), "meter_id"
    ) == [(9,)]


def test_year_overlay_aligns_by_day_of_year(spark):
    daily_usage = [
        ("2018-12-31", 7),
        ("2023-01-01", 5),
        ("2023-03-01", -2),
        ("2024-03-01", 4),
    ]
    boundary_rows = [
        (f"{day} 0{hour}:00", hour * kwh, 0, 0, 0)
        for day, kwh in daily_usage
        for hour in (0, 1)
    ]
    summary_df = summarize_readings(
        readings(spark, "tm p1 p2 n1 n2", *boundary_rows), UTC_DAYS
    )
    assert collect_in_order(
        reports.build_year_overlay(summary_df, at("2024-06-01")), "metric time value"
    ) == [
        ("2023", "2000-01-01", 5),
        ("2023", "2000-02-29", 3),
        ("2024", "2000-03-01", 4),
    ]


def test_dashboard_range_bounds_are_inclusive(spark):
    times = ["09:59:59", "10:00:00", "10:59:59", "11:00:00", "11:00:00.000001"]
    readings_df = readings(
        spark, "tm pwr", *((f"2024-01-01 {t}", 10 * n) for n, t in enumerate(times))
    )
    start = at("2024-01-01 10:00")
    end = at("2024-01-01 11:00")
    one_hour = timedelta(hours=1)
    avg_power_df = reports.compute_average_power(readings_df, start, end, one_hour)
    assert values(avg_power_df, "time value") == [
        ("2024-01-01 10:00", 15),
        ("2024-01-01 11:00", 30),
    ]
    assert values(filter_trailing_window(readings_df, end, one_hour), "pwr") == [
        (10,),
        (20,),
        (30,),
        (40,),
    ]


def test_order_grid_is_dense_and_sorted_with_nulls_last(spark):
    orders_df = create_df(
        spark,
        ORDERS,
        "id created status_name order_type",
        (3, "2024-01-01 11:10", None, "b"),
        (1, "2024-01-01 10:05", "new", "a"),
        (2, "2024-01-01 10:40", "new", "a"),
        (None, "2024-01-01 10:50", "new", "a"),
    )
    start = at("2024-01-01 10:00")
    end = at("2024-01-01 11:30")
    assert collect_in_order(reports.build_hourly_order_grid(orders_df, start, end)) == [
        ("2024-01-01 10:00", "new", "a", 2),
        ("2024-01-01 10:00", None, "b", 0),
        ("2024-01-01 11:00", "new", "a", 0),
        ("2024-01-01 11:00", None, "b", 0),
    ]
    assert (
        collect_in_order(reports.build_hourly_order_grid(orders_df, end, start)) == []
    )

"""Tests for calendar arithmetic in Python and Spark."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

import pytest
from dateutil.relativedelta import relativedelta
from hypothesis import given
from hypothesis import strategies as st

from tests.rows import at, readings
from wattledger.functions.periods import (
    GRAINS,
    LOCAL_ZONE,
    UTC,
    UTC_DAYS,
    UTC_MONTHS,
    Calendar,
    interval_start,
    to_local_time,
)
from wattledger.operators.summaries import REFRESH_POLICIES, RefreshPolicy

# Sao Paulo's DST transition skipped midnight on 2018-11-04; Kathmandu's UTC offset is +05:45.
ZONES = [UTC, LOCAL_ZONE, "America/Sao_Paulo", "Asia/Kathmandu"]
TIMESTAMPS = st.datetimes(
    datetime(2000, 1, 1), datetime(2035, 1, 1), timezones=st.just(ZoneInfo(UTC))
)


@given(TIMESTAMPS, st.sampled_from(GRAINS), st.sampled_from(ZONES))
def test_timestamp_is_within_period_bounds(timestamp, grain, zone):
    calendar = Calendar(grain, zone)
    period = calendar.period_at(timestamp)
    assert calendar.start(period) <= timestamp < calendar.end(period)


@pytest.mark.parametrize(
    ("day", "hours"), [(date(2024, 3, 31), 23), (date(2024, 10, 27), 25)]
)
def test_local_day_length_reflects_dst_transitions(day, hours):
    calendar = Calendar("day", LOCAL_ZONE)
    assert calendar.end(day) - calendar.start(day) == timedelta(hours=hours)


@pytest.mark.parametrize("zone", ZONES)
@pytest.mark.parametrize("grain", GRAINS)
def test_spark_calendar_arithmetic_matches_python(spark, grain, zone):
    boundary_dates = (
        "1969-12-31",
        "2018-11-03",
        "2024-02-29",
        "2024-03-30",
        "2024-10-26",
    )
    timestamps = [
        at(day) + timedelta(minutes=45 * n) for day in boundary_dates for n in range(64)
    ]
    calendar = Calendar(grain, zone)
    periods_df = (
        readings(spark, "tm", *zip(timestamps))
        .withColumn("period", calendar.period_of("tm"))
        .select("tm", "period", calendar.start_of("period"), to_local_time("tm", zone))
    )
    for timestamp, period, start, local_time in (
        row.values() for row in periods_df.toArrow().to_pylist()
    ):
        assert (period, start) == (
            calendar.period_at(timestamp),
            calendar.start(period),
        )
        assert local_time == timestamp.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def test_refresh_window_contains_only_complete_periods():
    now = at("2024-11-05 12:00")
    assert REFRESH_POLICIES["day"].window(UTC_DAYS, now) == (
        at("2022-10-28"),
        at("2024-11-05"),
    )
    assert REFRESH_POLICIES["month"].window(UTC_MONTHS, now) == (
        at("2024-09-01"),
        at("2024-11-01"),
    )
    aligned_policy = RefreshPolicy(relativedelta(days=3), relativedelta(days=1))
    assert aligned_policy.window(UTC_DAYS, at("2024-11-05")) == (
        at("2024-11-02"),
        at("2024-11-04"),
    )


def test_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="grain"):
        Calendar("week")
    with pytest.raises(ZoneInfoNotFoundError):
        Calendar("day", "Europe/Atlantis")
    with pytest.raises(ValueError, match="time zone"):
        UTC_DAYS.period_at(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="positive"):
        interval_start("tm", timedelta(0))

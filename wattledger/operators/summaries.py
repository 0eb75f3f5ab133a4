"""Summaries of first and last counter values per meter and period, and their derived metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.counters import delta, net_consumption
from wattledger.functions.periods import Calendar, to_utc, instant
from wattledger.operators.groups import (
    aggregate_first_and_last,
    merge_first_and_last,
    top_rows,
)
from wattledger.operators.ranges import filter_timestamped_readings
from wattledger.schema import COUNTERS, EXPORT_REGISTERS, IMPORT_REGISTERS, REGISTERS

# Sort order that determines a period's first and last reading. The counters are only tie-breakers.
READING_ORDER = ("tm", *COUNTERS)
COUNTER_BOUNDARY_COLUMNS = tuple(
    f"{boundary}_{counter}" for counter in COUNTERS for boundary in ("first", "last")
)


@dataclass(frozen=True)
class RefreshPolicy:
    """Refresh window offsets: the lookback for late-arriving readings and the lag behind now."""

    start_offset: relativedelta
    end_offset: relativedelta

    def window(self, calendar: Calendar, now: datetime) -> tuple[datetime, datetime]:
        """Return the start and exclusive end of the complete periods between the two offsets."""
        earliest = to_utc(now) - self.start_offset
        first_period = calendar.period_at(earliest)
        start = (
            earliest
            if calendar.start(first_period) == earliest
            else calendar.end(first_period)
        )
        return start, calendar.start(calendar.period_at(to_utc(now) - self.end_offset))


REFRESH_POLICIES = {
    "day": RefreshPolicy(relativedelta(days=740), relativedelta(hours=1)),
    "month": RefreshPolicy(relativedelta(months=3), relativedelta(days=1)),
}


def aggregate_period_boundaries(
    readings: DataFrame,
    calendar: Calendar,
    order_cols: Sequence[str] = READING_ORDER,
    **extra_aggs: Column,
) -> DataFrame:
    """Return `first_x` and `last_x` for each column in `order_cols`, per meter and period.

    `period` is a date. Periods with no readings are omitted.
    """
    with_period = filter_timestamped_readings(readings).withColumn(
        "period", calendar.period_of("tm")
    )
    # Group by period first: stored files are already in that order, so the map-side sort is cheap.
    return aggregate_first_and_last(
        with_period, ["period", "meter_id"], order_cols, **extra_aggs
    )


def summarize_readings(
    readings: DataFrame, calendar: Calendar, order_cols: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Build a summary in its storage schema, with `day` or `month` as the period start timestamp.

    `first_tm` and `last_tm` are kept so that new readings can be merged in incrementally.
    """
    return _select_with_period_start(
        aggregate_period_boundaries(readings, calendar, order_cols), calendar
    )


def roll_up_summaries(summaries: DataFrame, calendar: Calendar) -> DataFrame:
    """Roll up summary rows to the calendar's grain. Each input period must fit in one output period.

    Use this to merge partial summaries of the same periods, or to roll days up to months in the
    same time zone. Months are derived from their first and last reading, never by summing days.
    """
    with_period = summaries.withColumn("period", calendar.period_of("first_tm"))
    return _select_with_period_start(
        merge_first_and_last(with_period, ["period", "meter_id"]), calendar
    )


def add_energy_balance(summary: DataFrame, grain: str) -> DataFrame:
    """Add per-register deltas, import, export and net change to a summary. Nulls propagate."""
    return summary.select(
        "meter_id",
        grain,
        *COUNTER_BOUNDARY_COLUMNS,
        *(delta(register).alias(f"net_{register}") for register in REGISTERS),
        delta(*IMPORT_REGISTERS).alias("net_import"),
        delta(*EXPORT_REGISTERS).alias("net_export"),
        net_consumption().alias("net_change"),
    )


def get_latest_summaries(summary: DataFrame, grain: str, limit: int = 10) -> DataFrame:
    """Return each meter's latest `limit` summary rows, ranked by `place` (1 is the most recent)."""
    ranked = top_rows(summary, ["meter_id"], [F.desc(grain)], limit)
    return ranked.select("meter_id", grain, "place", *COUNTER_BOUNDARY_COLUMNS)


def freshness(summary: DataFrame, readings: DataFrame, calendar: Calendar) -> DataFrame:
    """Flag stale summaries by comparing each meter's latest stored and latest source period."""
    latest_stored = summary.groupBy("meter_id").agg(
        F.max(calendar.grain).alias("last_stored"), F.expr("count(*) AS periods")
    )
    latest_source = (
        filter_timestamped_readings(readings)
        .groupBy("meter_id")
        .agg(F.max("tm").alias("tm"))
        .withColumn("period", calendar.period_of("tm"))
        .select("meter_id", calendar.start_of("period").alias("last_source"))
    )
    return latest_source.join(latest_stored, "meter_id", "left").selectExpr(
        "meter_id",
        "last_stored",
        "last_source",
        "coalesce(last_stored < last_source, true) AS is_stale",
        "coalesce(periods, 0) AS periods",
    )


def drift(
    readings: DataFrame,
    calendar: Calendar,
    built_at: datetime,
    policy: RefreshPolicy,
    now: datetime,
) -> DataFrame:
    """Find periods that are missing or outdated in a summary built at `built_at` due to late data.

    `in_policy` indicates whether a refresh at `now` would repair the period. The original and
    current summaries are computed in a single aggregation, which needs one scan and no join.
    """
    row_sql = f"struct(tm, struct({', '.join(COUNTERS)}) AS counters)"
    boundaries = (
        filter_timestamped_readings(readings)
        .withColumns(
            {"late": F.col("loaded_at") >= instant(built_at), "row": F.expr(row_sql)}
        )
        .groupBy(calendar.period_of("tm").alias(calendar.grain), "meter_id")
        .agg(
            F.expr("min(row).counters AS first"),
            F.expr("max(row).counters AS last"),
            F.expr("min(if(late, NULL, row)).counters AS stored_first"),
            F.expr("max(if(late, NULL, row)).counters AS stored_last"),
            F.expr("count_if(late) AS late_rows"),
        )
    )
    refresh_start, refresh_end = (
        calendar.period_at(bound) for bound in policy.window(calendar, now)
    )
    return boundaries.filter(
        "NOT (first <=> stored_first AND last <=> stored_last)"
    ).selectExpr(
        "meter_id",
        calendar.grain,
        "if(stored_first IS NULL, 'missing', 'changed') AS drift",
        "late_rows",
        f"{calendar.grain} >= DATE '{refresh_start}' AND {calendar.grain} < DATE '{refresh_end}' AS in_policy",
    )


def _select_with_period_start(boundaries: DataFrame, calendar: Calendar) -> DataFrame:
    value_cols = [
        name for name in boundaries.columns if name not in ("meter_id", "period")
    ]
    with_period_start = boundaries.withColumn(
        calendar.grain, calendar.start_of("period")
    )
    return with_period_start.selectExpr("meter_id", calendar.grain, *value_cols)

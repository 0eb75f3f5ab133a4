"""Data quality checks on stored readings: invalid rows, gaps, counter drops and late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.counters import ENERGY_TYPE
from wattledger.functions.periods import (
    UTC_MONTHS,
    elapsed_micros,
    elapsed_seconds,
    interval_start,
    to_micros,
)
from wattledger.operators.points import (
    METER_DAY_WINDOW,
    build_register_columns,
    get_block_boundary_points,
    deduplicate_points,
    unpivot_registers,
)
from wattledger.schema import COUNTERS, REGISTERS

# Registers are rounded individually, so their sum may differ from the net counter by this much.
NET_TOLERANCE_KWH = "0.002"

# Maximum delay (inclusive) for each lateness bucket.
LATENESS_THRESHOLDS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "quarter": timedelta(days=90),
    "policy": timedelta(days=740),
}


def profile_data_quality(readings: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per meter. A row may fail several checks."""
    has_null_counter = " OR ".join(f"{name} IS NULL" for name in COUNTERS)
    return readings.groupBy("meter_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(*) - count(tm) AS null_times"),
        F.expr("count(tm) - count(DISTINCT tm) AS surplus_rows"),
        F.expr(f"count_if({has_null_counter}) AS null_counters"),
        F.expr(
            f"count_if(abs(net - (p1 + p2 - n1 - n2)) > {NET_TOLERANCE_KWH}) AS net_mismatches"
        ),
        F.expr("count_if(tm > loaded_at) AS clock_ahead"),
    )


def find_gaps(
    readings: DataFrame, threshold: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Find each meter's gaps longer than `threshold`, with the net energy delta across each gap.

    Time is split into blocks no longer than the threshold, so a gap always ends at the first
    reading of a block and the readings within a block do not need sorting.
    """
    return (
        get_block_boundary_points(readings, interval_start("tm", threshold))
        .filter(elapsed_micros("before_tm", "after_tm") > to_micros(threshold))
        .withColumn("gap_seconds", elapsed_seconds("before_tm", "after_tm"))
        .selectExpr(
            "meter_id",
            "before_tm AS gap_start",
            "after_tm AS gap_end",
            "gap_seconds",
            f"CAST(after_net - before_net AS {ENERGY_TYPE}) AS unseen_net",
        )
    )


def counter_drops(readings: DataFrame) -> DataFrame:
    """Find counter decreases and flag whether the next point recovers to the previous value.

    Lag and lead values are computed within each day. Only a day's first and last points, which
    lack one of them, go through a second window over the whole series.
    """
    registers = (*REGISTERS, "gas")
    measure_templates = {
        "value": "{r}",
        "previous_tm": f"lag(nvl2({{r}}, tm, NULL)) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
        "previous_value": f"lag({{r}}) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
        "next_value": f"lead({{r}}) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
    }
    point_keys = ["meter_id", "day", "tm"]
    intraday_df = deduplicate_points(readings, registers).select(
        *point_keys, *build_register_columns(registers, measure_templates)
    )
    is_day_boundary = "previous_value IS NULL OR next_value IS NULL"
    series_window = Window.partitionBy("meter_id", "register", "day").orderBy("tm")
    return (
        unpivot_registers(intraday_df, point_keys, registers, list(measure_templates))
        .filter(f"value IS NOT NULL AND ({is_day_boundary} OR value < previous_value)")
        .withColumn("day", F.expr(f"if({is_day_boundary}, NULL, day)"))
        .withColumns(
            {
                "previous_tm": F.coalesce(
                    "previous_tm", F.lag("tm").over(series_window)
                ),
                "previous_value": F.coalesce(
                    "previous_value", F.lag("value").over(series_window)
                ),
                "next_value": F.coalesce(
                    "next_value", F.lead("value").over(series_window)
                ),
            }
        )
        .filter("value < previous_value")
        .selectExpr(
            "meter_id",
            "register",
            "tm",
            "value AS new_value",
            "previous_tm",
            "previous_value",
            "(next_value >= previous_value) IS TRUE AS recovers",
        )
    )


def profile_lateness(readings: DataFrame) -> DataFrame:
    """Count readings and meters by ingestion delay bucket and UTC load month."""
    delay_micros = elapsed_micros("tm", "loaded_at")
    lateness = F.when(F.isnull("tm"), "no_time").when(delay_micros < 0, "ahead")
    for name, max_delay in LATENESS_THRESHOLDS.items():
        lateness = lateness.when(delay_micros <= to_micros(max_delay), name)
    return readings.groupBy(
        UTC_MONTHS.period_of("loaded_at").alias("load_month"),
        lateness.otherwise("beyond").alias("lateness"),
    ).agg(F.expr("count(*) AS row_count"), F.expr("count(DISTINCT meter_id) AS meters"))

"""Imputation of missing daily import as a per-meter level times a fleet-wide day factor."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.session import cached, get_shuffle_partitions
from wattledger.sources.folders import materialize

MAX_ITERATIONS = 2000

# Once the factors are roughly right, over-relaxation speeds up convergence.
PLAIN_ITERATIONS, OVERSHOOT = 2, 1.5


def estimate_days(usable_days: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Return daily `estimate_kwh` and `observed_kwh` from each meter's first day through its last.

    Days with no observations from any meter have no factor and are omitted. Over the observed days,
    estimates sum to each meter's total exactly, and to each day's total within `tolerance`.
    """
    observed = materialize(usable_days, "usable-days")
    day_factors = F.broadcast(_fit_day_factors(observed, tolerance))
    meter_levels = (
        observed.join(day_factors, "day")
        .groupBy("meter_id")
        .agg(
            F.expr("double(sum(import_kwh)) / sum(factor) AS level"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
        # Each row explodes into years of days, so avoid coalescing them into a few partitions.
        .repartition(get_shuffle_partitions(observed.sparkSession), "meter_id")
    )
    return (
        meter_levels.selectExpr(
            "meter_id", "level", "explode(sequence(first_day, last_day)) AS day"
        )
        .join(day_factors, "day")
        .join(observed, ["meter_id", "day"], "left")
        .selectExpr(
            "meter_id",
            "day",
            "import_kwh AS observed_kwh",
            "level * factor AS estimate_kwh",
        )
    )


def _fit_day_factors(observed: DataFrame, tolerance: float) -> DataFrame:
    """Fit day factors by iterative proportional fitting, alternating meter and day totals.

    The observations are partitioned by meter once, so each iteration shuffles only day totals.
    There is one factor per calendar day regardless of the number of meters, so the factors can be
    collected and broadcast, which also keeps the lineage from growing.
    """
    meter_window = Window.partitionBy("meter_id")
    level = F.sum("kwh").over(meter_window) / F.sum("factor").over(meter_window)
    daily_import = observed.selectExpr("meter_id", "day", "double(import_kwh) AS kwh")
    with cached(
        daily_import.repartition("meter_id").sortWithinPartitions("meter_id")
    ) as meter_days:
        with_factors = meter_days.withColumn("factor", F.lit(1.0))
        for iteration in range(MAX_ITERATIONS):
            fit_result = (
                with_factors.withColumn("level", level)
                .groupBy("day", "factor")
                .agg(F.expr("sum(kwh) / sum(level) AS better"))
                .selectExpr("*", "abs(factor / better - 1) AS error")
                .toArrow()
            )
            factors = observed.sparkSession.createDataFrame(fit_result)
            if (pc.max(fit_result["error"]).as_py() or 0) <= tolerance:
                return factors.select("day", "factor")
            step_size = 1 if iteration < PLAIN_ITERATIONS else OVERSHOOT
            updated_factors = factors.selectExpr(
                "day", f"factor * pow(better / factor, {step_size}) AS factor"
            )
            with_factors = meter_days.join(F.broadcast(updated_factors), "day")
    raise RuntimeError(f"day factors did not settle in {MAX_ITERATIONS} iterations")

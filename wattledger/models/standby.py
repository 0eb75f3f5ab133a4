"""Per-meter standby power, estimated from night-time readings by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import LOCAL_ZONE, to_local_time
from wattledger.operators.power import deduplicate_power_readings
from wattledger.sources.folders import materialize

NIGHT_HOURS = (1, 2, 3, 4)

# Clipping iterations to run in one stage, with no shuffle between them, before materializing.
CLIPS_PER_PASS = 8

_METER_WINDOW = "OVER (PARTITION BY meter_id)"


def estimate_standby_power(
    readings: DataFrame, zone: str = LOCAL_ZONE, num_stddevs: float = 2.5
) -> DataFrame:
    """Return each meter's night-time `points`, inlier count `kept` and inlier mean `standby_pwr`.

    Points more than `num_stddevs` standard deviations from the mean are removed iteratively
    until convergence. The readings are scanned once to build a histogram per meter and wattage,
    and each subsequent pass processes only the meters that have not converged.
    """
    if num_stddevs <= 1:
        raise ValueError("one deviation or less could discard every point")
    night_readings = readings.filter(
        F.hour(to_local_time("tm", zone)).isin(*NIGHT_HOURS)
    )
    histogram = (
        deduplicate_power_readings(night_readings)
        .groupBy("meter_id", "pwr")
        .count()
        .selectExpr("*", f"sum(count) {_METER_WINDOW} AS points")
    )
    converged_dfs = []
    while not converged_dfs or not histogram.isEmpty():
        for _ in range(CLIPS_PER_PASS):
            histogram = _sigma_clip(histogram, num_stddevs)
        clipped_df = materialize(
            histogram.selectExpr("*", f"n = sum(count) {_METER_WINDOW} AS done"),
            "standby",
        )
        converged_dfs.append(clipped_df.filter("done"))
        histogram = clipped_df.filter("NOT done")
    return (
        reduce(DataFrame.union, converged_dfs)
        .groupBy("meter_id", "points")
        .agg(
            F.expr("sum(count) AS kept"),
            F.expr("sum(count * pwr) / sum(count) AS standby_pwr"),
        )
    )


def _sigma_clip(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Run one sigma-clipping iteration per meter. `n` is the point count before clipping.

    Deviations are scaled by `n` to make them integers, so a point exactly on the threshold is kept.
    """
    histogram_columns = ("meter_id", "pwr", "count", "points")
    return (
        histogram.selectExpr(
            *histogram_columns,
            f"sum(count) {_METER_WINDOW} AS n",
            f"pow(pwr * sum(count) {_METER_WINDOW} - sum(count * pwr) {_METER_WINDOW}, 2) AS squared",
        )
        .selectExpr("*", f"sum(count * squared) {_METER_WINDOW} AS all_squared")
        .filter(f"n * squared <= {num_stddevs**2}D * all_squared")
        .selectExpr(*histogram_columns, "n")
    )

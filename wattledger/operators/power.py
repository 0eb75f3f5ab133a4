"""Power analytics: time-weighted means, chart envelopes, load profiles and peak demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.periods import (
    HOUR,
    LOCAL_ZONE,
    UTC_DAYS,
    UTC_MONTHS,
    interval_start,
    to_micros,
    to_local_time,
)
from wattledger.operators.groups import exact_median
from wattledger.operators.points import deduplicate_points

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def filter_valid_power(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null timestamp and power value."""
    return readings.filter("tm IS NOT NULL AND pwr IS NOT NULL")


def deduplicate_power_readings(readings: DataFrame) -> DataFrame:
    """Keep one power value per meter and timestamp so that duplicates are not double-counted."""
    return deduplicate_points(filter_valid_power(readings), ["pwr"])


def time_weighted_hourly_power(readings: DataFrame) -> DataFrame:
    """Compute time-weighted hourly mean power, forward-filling each point for at most an hour.

    Points are only sorted within their hour. Each hour's last point is handled afterwards, in a
    window over the hourly aggregates, and may carry over into the next hour.
    """
    hour_micros = to_micros(HOUR)
    hour_window = Window.partitionBy("meter_id", "hour").orderBy("at")
    hourly_df = (
        deduplicate_power_readings(readings)
        .selectExpr("meter_id", "pwr", "unix_micros(tm) AS at")
        .selectExpr("*", f"at - pmod(at, {hour_micros}) AS hour")
        .withColumn("next_at", F.lead("at").over(hour_window))
        .groupBy("meter_id", "hour")
        .agg(
            F.expr("nvl(sum(pwr * (next_at - at)), 0) AS inner_energy"),
            F.expr("min(at) AS first_at"),
            F.expr("max(at) AS last_at"),
            F.expr("max_by(pwr, at) AS last_pwr"),
        )
    )
    next_at = F.lead("first_at").over(Window.partitionBy("meter_id").orderBy("hour"))
    current_hour_fields = (
        "hour, last_at - first_at + stays, inner_energy + last_pwr * stays"
    )
    next_hour_fields = (
        f"hour + {hour_micros}, holds - stays, last_pwr * (holds - stays)"
    )
    return (
        hourly_df.withColumn("next_at", next_at)
        .selectExpr("*", f"least(nvl(next_at - last_at, 0), {hour_micros}) AS holds")
        .selectExpr("*", f"least(holds, hour + {hour_micros} - last_at) AS stays")
        .selectExpr(
            "meter_id",
            f"stack(2, {current_hour_fields}, {next_hour_fields}) AS (hour, held, energy)",
        )
        .filter("held > 0")
        .groupBy("meter_id", F.timestamp_micros("hour").alias("hour_start"))
        .agg(
            F.expr("sum(held) / 1000000 AS covered_seconds"),
            F.expr("sum(energy) / sum(held) AS mean_pwr"),
        )
    )


def chart_envelope(
    readings: DataFrame, interval: timedelta = timedelta(days=7)
) -> DataFrame:
    """Downsample for line charts to the first, last, min and max point per interval (M4)."""
    point_aggs = {
        "first": "min(struct(tm, pwr))",
        "last": "max(struct(tm, pwr))",
        "min": "min(struct(pwr, tm))",
        "max": "min(struct(-bigint(pwr), tm, pwr))",
    }
    return (
        filter_valid_power(readings)
        .groupBy(interval_start("tm", interval).alias("time"), "meter_id")
        .agg(*(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in point_aggs.items()))
        .selectExpr(
            "meter_id",
            "time",
            *(
                f"{name}.{field} AS {name}_{field}"
                for name in point_aggs
                for field in ("tm", "pwr")
            ),
        )
    )


def load_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each meter's typical power by local hour, separately for weekdays and weekends."""
    local_time = to_local_time("tm", zone)
    points = deduplicate_power_readings(readings).withColumns(
        {"is_weekend": F.weekday(local_time) >= 5, "local_hour": F.hour(local_time)}
    )
    group_keys = ["meter_id", "is_weekend", "local_hour"]
    return exact_median(
        points,
        group_keys,
        "pwr",
        points=F.sum("count"),
        mean_pwr=F.expr("sum(double(pwr) * count) / sum(count)"),
        export_share=F.expr("sum(if(pwr < 0, count, 0)) / sum(count)"),
    ).select(*group_keys, "points", "mean_pwr", "median_pwr", "export_share")


def monthly_peaks(readings: DataFrame) -> DataFrame:
    """Find the 15-minute interval with the highest mean power per meter and UTC month."""
    return (
        deduplicate_power_readings(readings)
        .groupBy(
            "meter_id", interval_start("tm", timedelta(minutes=15)).alias("quarter")
        )
        .agg(F.avg("pwr").alias("demand"))
        .groupBy("meter_id", UTC_MONTHS.period_of("quarter").alias("month"))
        .agg(
            F.expr("max(demand) AS peak_pwr"),
            F.expr("min(struct(-demand, quarter)).quarter AS peak_start"),
            F.expr("int(count(*)) AS quarters"),
        )
    )


def yearly_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate power quantiles per meter and UTC year, with a rank error of about 1/`accuracy`."""
    quantiles = F.percentile_approx("pwr", list(QUANTILES.values()), accuracy)
    return (
        filter_valid_power(readings)
        .groupBy("meter_id", F.year(UTC_DAYS.period_of("tm")).alias("year"))
        .agg(F.expr("count(*) AS readings"), quantiles.alias("levels"))
        .withColumns({name: F.get("levels", i) for i, name in enumerate(QUANTILES)})
        .drop("levels")
    )

"""Usage analytics on cumulative counters: fleet totals, comparisons and corrected figures.

Windows partitioned only by meter run over daily or monthly aggregates, so partition size is
bounded by the number of periods regardless of how many readings a meter has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.counters import (
    ENERGY_TYPE,
    MAX_PLAUSIBLE_DAILY_KWH,
    delta,
    exported_energy,
    imported_energy,
)
from wattledger.functions.periods import (
    LOCAL_ZONE,
    UTC_DAYS,
    UTC_MONTHS,
    Calendar,
    elapsed_micros,
    to_micros,
)
from wattledger.operators.groups import top_rows
from wattledger.operators.points import (
    METER_DAY_WINDOW,
    build_register_columns,
    get_block_boundary_points,
    deduplicate_points,
    unpivot_registers,
)
from wattledger.operators.summaries import aggregate_period_boundaries
from wattledger.schema import IMPORT_REGISTERS, REGISTERS

_IMPORT_ORDER = ("tm", "net", *IMPORT_REGISTERS)


def compute_valid_daily_imports(readings: DataFrame) -> DataFrame:
    """Compute `import_kwh` per meter and UTC `day`, keeping only positive, plausible values."""
    return (
        aggregate_period_boundaries(readings, UTC_DAYS, _IMPORT_ORDER)
        .select(
            "meter_id",
            F.col("period").alias("day"),
            imported_energy().alias("import_kwh"),
        )
        .filter(f"import_kwh > 0 AND import_kwh <= {MAX_PLAUSIBLE_DAILY_KWH}")
    )


def compute_fleet_totals(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute fleet-wide daily import and export, excluding meter-days with implausible values."""
    valid_range_sql = f"BETWEEN 0 AND {MAX_PLAUSIBLE_DAILY_KWH}"
    return (
        aggregate_period_boundaries(readings, Calendar("day", zone))
        .withColumns(
            {
                "day": F.col("period"),
                "taken": imported_energy(),
                "returned": exported_energy(),
            }
        )
        .selectExpr(
            "*", f"taken {valid_range_sql} AND returned {valid_range_sql} AS sound"
        )
        .groupBy("day")
        .agg(
            F.expr("count(*) AS meters"),
            F.expr("count_if(NOT sound) AS suspect_meters"),
            F.expr(f"CAST(sum(if(sound, taken, 0)) AS {ENERGY_TYPE}) AS import_kwh"),
            F.expr(f"CAST(sum(if(sound, returned, 0)) AS {ENERGY_TYPE}) AS export_kwh"),
            F.expr("count_if(sound AND returned > taken) AS net_exporters"),
        )
    )


def get_top_importers(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` meters by grid import per UTC month, with their share of the total."""
    # Filter null months explicitly. Otherwise the join infers the filter on only one side, which
    # prevents the two sides from reusing the same scan.
    monthly_imports = (
        aggregate_period_boundaries(readings, UTC_MONTHS, _IMPORT_ORDER)
        .select(
            F.col("period").alias("month"),
            "meter_id",
            imported_energy().alias("import_kwh"),
        )
        .filter("import_kwh > 0 AND month IS NOT NULL")
    )
    totals = monthly_imports.groupBy("month").agg(F.sum("import_kwh").alias("total"))
    top_meters = top_rows(
        monthly_imports, ["month"], [F.desc("import_kwh"), F.asc("meter_id")], limit
    )
    return top_meters.join(totals, "month").selectExpr(
        "month",
        "place",
        "meter_id",
        "import_kwh",
        "double(import_kwh) / double(total) AS share",
    )


def compute_year_over_year(readings: DataFrame) -> DataFrame:
    """Compute monthly import and export per meter, with their year-over-year change."""
    month_index = F.expr("12 * year(month) + month(month)")
    prior_year_window = (
        Window.partitionBy("meter_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    monthly_usage = aggregate_period_boundaries(readings, UTC_MONTHS).select(
        "meter_id",
        F.col("period").alias("month"),
        imported_energy().alias("import_kwh"),
        exported_energy().alias("export_kwh"),
    )

    def yoy_change(col_name: str) -> Column:
        return (F.col(col_name) - F.max(col_name).over(prior_year_window)).cast(
            ENERGY_TYPE
        )

    return monthly_usage.withColumns(
        {
            "import_change": yoy_change("import_kwh"),
            "export_change": yoy_change("export_kwh"),
        }
    )


def compute_daily_gas_usage(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute daily gas usage and its 7-day rolling mean, ignoring days with no readings."""
    rolling_window = (
        Window.partitionBy("meter_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    day_count = F.count("*").over(rolling_window)
    return (
        aggregate_period_boundaries(
            readings.filter("gas IS NOT NULL"), Calendar("day", zone), ("tm", "gas")
        )
        .select(
            "meter_id", F.col("period").alias("day"), delta("gas").alias("gas_used")
        )
        .withColumns(
            {
                "week_mean": F.sum("gas_used").over(rolling_window).cast("double")
                / day_count,
                "week_days": day_count.cast("int"),
            }
        )
    )


def compute_usage_between_days(readings: DataFrame) -> DataFrame:
    """Compute the net usage missing from daily totals, per meter and UTC month.

    This is the usage between one day's last reading and the next day's first reading.
    """
    return (
        aggregate_period_boundaries(readings, UTC_DAYS, ("tm", "net"))
        .groupBy("meter_id", F.trunc("period", "month").alias("month"))
        .agg(
            F.expr("max_by(last_net, period) - min_by(first_net, period) AS whole"),
            F.expr("nvl(sum(last_net - first_net), 0) AS parts"),
            F.expr("int(count(last_net - first_net)) AS days_counted"),
        )
        .selectExpr(
            "meter_id",
            "month",
            f"CAST(whole AS {ENERGY_TYPE}) AS month_net",
            f"CAST(parts AS {ENERGY_TYPE}) AS days_net",
            "days_counted",
            f"CAST(whole - parts AS {ENERGY_TYPE}) AS lost_net",
        )
    )


def compute_reset_aware_monthly_usage(readings: DataFrame) -> DataFrame:
    """Sum positive deltas into monthly usage per register, counting negative deltas as resets.

    Counter values of exactly zero are treated as glitches and skipped. Deltas are aggregated
    within each day first, leaving only the deltas across day boundaries to compute.
    """
    cleaned_readings = readings.selectExpr(
        "meter_id", "tm", *(f"nullif({r}, 0) AS {r}" for r in REGISTERS)
    )
    deltas = deduplicate_points(cleaned_readings, REGISTERS).selectExpr(
        "*",
        *(
            f"{r} - lag({r}) IGNORE NULLS OVER ({METER_DAY_WINDOW}) AS step_{r}"
            for r in REGISTERS
        ),
    )
    agg_templates = {
        "risen": "sum(greatest(step_{r}, 0))",
        "falls": "count_if(step_{r} < 0)",
        "steps": "count(step_{r})",
        "opening": "min_by({r}, nvl2({r}, tm, NULL))",
        "closing": "max_by({r}, nvl2({r}, tm, NULL))",
    }
    daily_stats = deltas.groupBy("meter_id", "day").agg(
        *build_register_columns(REGISTERS, agg_templates)
    )
    register_window = Window.partitionBy("meter_id", "register").orderBy("day")
    return (
        unpivot_registers(
            daily_stats, ["meter_id", "day"], REGISTERS, list(agg_templates)
        )
        .filter("opening IS NOT NULL")
        .withColumn("entry", F.col("opening") - F.lag("closing").over(register_window))
        .filter("steps > 0 OR entry IS NOT NULL")
        .groupBy("meter_id", "register", F.trunc("day", "month").alias("month"))
        .agg(
            F.expr(
                f"CAST(sum(risen + greatest(entry, 0)) AS {ENERGY_TYPE}) AS used_kwh"
            ),
            F.expr("sum(falls) + count_if(entry < 0) AS resets"),
        )
    )


def interpolate_midnight_readings(
    readings: DataFrame,
    zone: str = LOCAL_ZONE,
    max_gap: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Linearly interpolate the net counter at each local midnight from the adjacent readings."""
    calendar = Calendar("day", zone)
    boundary_points = get_block_boundary_points(
        readings.filter("net IS NOT NULL"), calendar.period_of("tm")
    )
    midnight_dates = F.when(
        elapsed_micros("before_tm", "after_tm") <= to_micros(max_gap),
        F.expr(
            "transform(sequence(1, datediff(block, before_block)), n -> before_block + n)"
        ),
    ).when(F.col("after_tm") == calendar.start_of("block"), F.array("block"))

    is_exact_match = F.col("after_tm") == F.col("midnight")
    elapsed_fraction = elapsed_micros("before_tm", "midnight") / elapsed_micros(
        "before_tm", "after_tm"
    )
    interpolated_net = (
        F.expr("double(before_net)")
        + F.expr("double(after_net - before_net)") * elapsed_fraction
    )
    return (
        boundary_points.withColumn("day", F.explode(midnight_dates))
        .withColumn("midnight", calendar.start_of("day"))
        .select(
            "meter_id",
            "day",
            F.when(is_exact_match, F.col("after_tm"))
            .otherwise(F.col("before_tm"))
            .alias("before_tm"),
            "after_tm",
            F.when(is_exact_match, F.expr("double(after_net)"))
            .otherwise(interpolated_net)
            .alias("net_estimate"),
        )
    )


def detect_daily_import_anomalies(
    readings: DataFrame, lookback_days: int = 28, min_days: int = 7, factor: int = 3
) -> DataFrame:
    """Return days with import above `factor` times, or below 1/`factor` of, the trailing median."""
    meter_window = Window.partitionBy("meter_id").orderBy(F.unix_date("day"))
    recent_imports = F.collect_list("wh").over(
        meter_window.rangeBetween(-lookback_days, -1)
    )
    # Use integer watt-hours and twice the median to keep the comparison exact.
    twice_median_sql = (
        "get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))"
    )
    direction_sql = f"""CASE
        WHEN 2 * wh > {factor} * twice_usual THEN 'high'
        WHEN 2 * wh * {factor} < twice_usual THEN 'low'
    END"""
    return (
        compute_valid_daily_imports(readings)
        .withColumn("wh", F.expr("bigint(import_kwh * 1000)"))
        .withColumn("recent", F.sort_array(recent_imports))
        .withColumn(
            "twice_usual",
            F.expr(f"if(size(recent) >= {min_days}, {twice_median_sql}, NULL)"),
        )
        .selectExpr(
            "meter_id",
            "day",
            "import_kwh",
            "twice_usual / 2000 AS usual_kwh",
            # `explode` blocks predicate pushdown, so the filter does not sort `recent` again.
            f"explode(array({direction_sql})) AS direction",
        )
        .filter("direction IS NOT NULL")
    )

"""Projection of this year's cumulative net consumption to 31 December, with prediction intervals.

The baseline extrapolates each meter's rate over recent weeks. Previous years show how far actual
consumption drifted from a baseline computed on the same date. Drift is normalised by the meter's
daily gross energy (`turnover`, import plus export), so large and small meters can be pooled. The
expected drift is a weighted average of the meter's own history and that of its peer group (`kind`),
and the interval is derived from the variance within the peer group.
"""

from datetime import date, datetime
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.counters import (
    MAX_PLAUSIBLE_DAILY_KWH,
    exported_energy,
    imported_energy,
    net_consumption,
)
from wattledger.functions.periods import UTC_DAYS
from wattledger.operators.ranges import filter_time_range

RECENT_DAYS = 28
# Meters that export more than this fraction of their gross energy are treated as solar producers.
PRODUCER_SHARE = 0.1
# Weight of the peer group's drift, in equivalent years of the meter's own history.
PEER_WEIGHT = 2
# Weight (in years) and standard deviation of the prior, for peer groups with little history.
PRIOR_WEIGHT, PRIOR_SPREAD = 2, 0.4


def project_year_end(
    daily_summary: DataFrame, now: datetime, coverage: float = 0.8
) -> DataFrame:
    """Project cumulative net consumption per meter and UTC day from today through 31 December.

    `projected_kwh` continues from `year_to_date_kwh`, the total through yesterday, assuming the
    meter reports on all remaining days. The actual value is expected to lie between `low_kwh` and
    `high_kwh` for a fraction `coverage` of the meters. `own_years` and `peer_years` give the amount
    of history each row is based on.
    """
    today = UTC_DAYS.period_at(now)
    horizon = (date(today.year, 12, 31) - today).days + 1
    daily_energy = _days(
        filter_time_range(daily_summary, "day", end=UTC_DAYS.start(today)), horizon
    )
    history = _with_year_to_date_stats(daily_energy)

    cumulative_window = Window.partitionBy("meter_id", "year").orderBy("ahead")
    drifts = history.filter("ahead > 0 AND net IS NOT NULL").withColumn(
        "drift",
        (F.avg("net").over(cumulative_window) - F.col("rate")) / F.col("turnover"),
    )
    meter_stats = drifts.groupBy("meter_id", "ahead").agg(
        F.expr("count(*) AS own_years"), F.expr("sum(drift) AS own_drift")
    )
    peer_stats = drifts.groupBy("kind", "ahead").agg(
        F.expr("count(*) AS peer_years"),
        F.expr("avg(drift) AS peer_drift"),
        F.expr("var_pop(drift) AS peer_variance"),
    )

    drift_sql = (
        f"(own_drift + {PEER_WEIGHT} * peer_drift) / (own_years + {PEER_WEIGHT})"
    )
    weighted_prior_variance = PRIOR_WEIGHT * PRIOR_SPREAD**2
    stddev_sql = f"sqrt((peer_years * peer_variance + {weighted_prior_variance}D) / (peer_years + {PRIOR_WEIGHT}))"
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)
    return (
        history.filter(f"year = {today.year}")
        .select("meter_id", "kind", "year_to_date_kwh", "rate", "turnover")
        .distinct()
        .withColumn("ahead", F.expr(f"explode(sequence(1, {horizon}))"))
        .join(meter_stats, ["meter_id", "ahead"], "left")
        # Small enough to broadcast: at most two peer groups times the days in a year.
        .join(F.broadcast(peer_stats), ["kind", "ahead"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"year_to_date_kwh + ahead * (rate + turnover * {drift_sql}) AS projected_kwh",
            f"ahead * turnover * {z_score}D * {stddev_sql} AS margin",
        )
        .selectExpr(
            "meter_id",
            f"date_add(DATE '{today}', ahead - 1) AS day",
            "kind",
            "year_to_date_kwh",
            "projected_kwh",
            "projected_kwh - margin AS low_kwh",
            "projected_kwh + margin AS high_kwh",
            "own_years",
            "peer_years",
        )
    )


def _days(daily_summary: DataFrame, horizon: int) -> DataFrame:
    """Align daily energy on year end, so that today's date has `ahead` = 1 in every year.

    `drawn` is the unfiltered net consumption. `net` and `returned` are null on implausible days.
    """
    valid_range = f"BETWEEN 0 AND {MAX_PLAUSIBLE_DAILY_KWH}"
    is_valid = f"taken {valid_range} AND returned {valid_range}"
    return daily_summary.select(
        "meter_id",
        UTC_DAYS.period_of("day").alias("day"),
        net_consumption().cast("double").alias("drawn"),
        imported_energy().cast("double").alias("taken"),
        exported_energy().cast("double").alias("returned"),
    ).selectExpr(
        "meter_id",
        "year(day) AS year",
        f"{horizon} - datediff(make_date(year(day), 12, 31), day) AS ahead",
        "drawn",
        f"if({is_valid}, taken - returned, NULL) AS net",
        f"if({is_valid}, returned, NULL) AS returned",
    )


def _with_year_to_date_stats(daily_energy: DataFrame) -> DataFrame:
    """Add year-to-date statistics per meter and year, as of today's date in that year."""

    def ytd_agg_sql(aggregate: str, expr: str, start_offset: int = -366) -> str:
        filtered_expr = f"if(ahead > {start_offset} AND ahead <= 0, {expr}, NULL)"
        return f"{aggregate}({filtered_expr}) OVER (PARTITION BY meter_id, year)"

    return (
        daily_energy.selectExpr(
            "*",
            f"coalesce({ytd_agg_sql('sum', 'drawn')}, {ytd_agg_sql('sum', 'net')}) AS year_to_date_kwh",
            f"coalesce({ytd_agg_sql('avg', 'net', -RECENT_DAYS)}, {ytd_agg_sql('avg', 'net')}) AS rate",
            f"{ytd_agg_sql('avg', 'net + 2 * returned')} AS turnover",
            f"{ytd_agg_sql('avg', 'returned')} AS mean_returned",
        )
        .filter("turnover > 0")
        .selectExpr(
            "*",
            f"if(mean_returned > {PRODUCER_SHARE} * turnover, 'producer', 'consumer') AS kind",
        )
    )

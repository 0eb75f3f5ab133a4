"""Tests for models and estimates using brute-force references, invariants and holdout data."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.rows import at, readings, values
from wattledger.functions.periods import UTC_DAYS
from wattledger.models import forecast, load_shapes, projection, seasonal, standby
from wattledger.operators.summaries import summarize_readings
from wattledger.operators.usage import compute_valid_daily_imports
from wattledger.plans import sql
from wattledger.plans.catalog import QUERIES, get_reference_sql
from wattledger.sources.dataset import load_readings
from wattledger.sources.table import Table


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


def result(spark, query_name: str, data_dir: str, **kwargs) -> pd.DataFrame:
    return QUERIES[query_name](spark, data_dir, **kwargs).toArrow().to_pandas()


def query_duckdb(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def usable_days(data_dir: str) -> pd.DataFrame:
    query = f"SELECT meter_id, day, import_kwh::DOUBLE AS kwh FROM {sql.VALID_DAILY_IMPORTS} ORDER BY ALL"
    return query_duckdb(data_dir, query)


def reference_sigma_clip(points: list[int]) -> list[int]:
    while True:
        mean = Fraction(sum(points), len(points))
        squared_threshold = (
            Fraction(25, 4) * sum((x - mean) ** 2 for x in points) / len(points)
        )
        inliers = [x for x in points if (x - mean) ** 2 <= squared_threshold]
        if inliers == points:
            return inliers
        points = inliers


def test_standby_power_matches_reference_sigma_clip(spark, data_dir):
    night_pdf = query_duckdb(
        data_dir, f"FROM {sql.POWER_POINTS} WHERE hour({sql.LOCAL_TM}) BETWEEN 1 AND 4"
    )
    expected = []
    for meter_id, powers in night_pdf.groupby("meter_id").pwr:
        inliers = reference_sigma_clip(powers.tolist())
        expected.append(
            (
                meter_id,
                len(powers),
                len(inliers),
                pytest.approx(sum(inliers) / len(inliers)),
            )
        )
    assert values(QUERIES["standby_power_clipped"](spark, data_dir)) == expected


def test_standby_keeps_boundary_points_and_clips_until_convergence(spark):
    boundary_series = [10] * 25 + [39] * 4
    slow_converging_series = [0] * 30 + [3**n for n in range(19)]
    power_series = [boundary_series, slow_converging_series, [2**31 - 1] * 7, [5]]
    rows = [
        (meter_id, f"2024-01-01 01:{minute:02}", power)
        for meter_id, powers in enumerate(power_series)
        for minute, power in enumerate(powers)
    ]
    standby_df = standby.estimate_standby_power(
        readings(spark, "meter_id tm pwr", *rows)
    )
    assert values(standby_df, "meter_id kept") == [(0, 29), (1, 30), (2, 7), (3, 1)]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = (
        "SELECT meter_id, year(timezone('UTC', tm)) AS year, pwr FROM meter_readings"
    )
    groups = query_duckdb(data_dir, query).dropna().groupby(["meter_id", "year"]).pwr
    quantiles_pdf = result(spark, "power_quantiles_approx", data_dir).set_index(
        ["meter_id", "year"]
    )
    assert len(quantiles_pdf) == len(groups)
    for key, powers in groups:
        n, *quantiles = quantiles_pdf.loc[key]
        assert n == len(powers) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            ranks = np.flatnonzero(np.sort(powers) == quantile) + 1
            assert abs(ranks - probability * n).min() <= 0.01 * n + 1


def test_approx_distinct_counts_are_within_five_percent(spark, folders):
    exact_counts_sql = """
        SELECT coalesce(side, 'both') AS scope, coalesce(month, 'all') AS period, count(*) AS n,
            count(DISTINCT (meter_id, tm)) AS readings, count(DISTINCT meter_id) AS meters
        FROM (SELECT *, strftime(timezone('UTC', tm), '%Y-%m') AS month FROM (
            SELECT 'primary' AS side, meter_id, tm FROM meter_readings
            UNION ALL SELECT 'replica', meter_id, tm FROM replica_readings))
        WHERE tm IS NOT NULL GROUP BY CUBE (side, month)"""
    estimates_pdf = result(spark, "distinct_readings_approx", folders["large"])
    merged_pdf = estimates_pdf.merge(
        query_duckdb(folders["large"], exact_counts_sql), how="outer"
    )
    assert (merged_pdf.row_count == merged_pdf.n).all()
    for metric in ("readings", "meters"):
        error = abs(merged_pdf[f"{metric}_estimate"] - merged_pdf[metric])
        assert (error <= np.maximum(0.05 * merged_pdf[metric], 2)).all()


def test_each_meter_is_assigned_to_nearest_centroid(spark, folders):
    medians_sql = f"""
        SELECT meter_id, hour({sql.LOCAL_TM}) AS hour, median(pwr::DOUBLE) AS pwr
        FROM meter_readings WHERE tm IS NOT NULL GROUP BY ALL"""
    curves_pdf = (
        query_duckdb(folders["large"], medians_sql)
        .pivot(index="meter_id", columns="hour")
        .dropna()
    )
    shapes_pdf = curves_pdf.div(np.linalg.norm(curves_pdf, axis=1), axis=0)
    clusters_pdf = result(spark, "load_shape_clusters", folders["large"])
    clusters_pdf = clusters_pdf.set_index("meter_id").sort_index()
    assert clusters_pdf.index.equals(
        shapes_pdf.index
    ) and clusters_pdf.cluster.unique().tolist() == [0, 1, 2, 3]
    centroids_pdf = shapes_pdf.groupby(clusters_pdf.cluster).mean()
    distances = np.linalg.norm(
        shapes_pdf.values[:, None] - centroids_pdf.values, axis=2
    )
    assert clusters_pdf.distance.values == pytest.approx(
        distances[range(len(clusters_pdf)), clusters_pdf.cluster]
    )
    assert (clusters_pdf.distance <= distances.min(axis=1) + 1e-6).all()


def test_load_shape_clustering_is_scale_invariant(spark, tmp_path):
    curves = {
        1: range(24, 0, -1),
        2: range(1, 25),
        3: range(7, 169, 7),
        4: [0] * 24,
        5: range(23),
    }
    rows = [
        (m, f"2024-01-01 {h:02}:00", w)
        for m, c in curves.items()
        for h, w in enumerate(c)
    ]
    shapes_df = load_shapes.load_shapes(readings(spark, "meter_id tm pwr", *rows))
    centroids_table = Table(spark, str(tmp_path))
    clusters_df = load_shapes.cluster_shapes(shapes_df, centroids_table)
    assert values(clusters_df) == [(1, 0, 0), (2, 1, 0), (3, 1, 0)]
    assert values(centroids_table.read(), "cluster meters") == [(0, 1), (1, 2)]


def test_daily_estimates_match_observed_totals_per_meter_and_day(spark, data_dir):
    estimates_pdf = result(spark, "missing_day_estimates", data_dir)
    daily_pdf = usable_days(data_dir)
    date_ranges_pdf = daily_pdf.groupby("meter_id").day.agg(["min", "max"])
    expected_keys = [
        (meter_id, day)
        for meter_id, first_day, last_day in date_ranges_pdf.itertuples()
        for day in set(daily_pdf.day)
        if first_day <= day <= last_day
    ]
    assert sorted(zip(estimates_pdf.meter_id, estimates_pdf.day)) == sorted(
        expected_keys
    )

    observed_pdf = estimates_pdf.dropna().merge(daily_pdf, how="outer")
    assert (observed_pdf.observed_kwh.astype(float) == observed_pdf.kwh).all()
    for group_col in ("meter_id", "day"):
        totals_pdf = observed_pdf.groupby(group_col)[["estimate_kwh", "kwh"]].sum()
        assert totals_pdf.estimate_kwh.values == pytest.approx(
            totals_pdf.kwh.values, rel=0.01
        )
    log_kwh_pdf = np.log(
        estimates_pdf.pivot(index="day", columns="meter_id", values="estimate_kwh")
    )
    log_ratios_pdf = log_kwh_pdf.sub(log_kwh_pdf[log_kwh_pdf.count().idxmax()], axis=0)
    assert (estimates_pdf.estimate_kwh > 0).all() and log_ratios_pdf.std().max() < 1e-9


def test_seasonal_model_matches_least_squares_fit(spark, folders):
    expected = []
    for meter_id, daily_pdf in usable_days(folders["medium"]).groupby("meter_id"):
        if len({day.month for day in daily_pdf.day}) >= 6:
            x = (
                2
                * np.pi
                * daily_pdf.day.to_numpy("datetime64[D]").astype(float)
                / 365.25
            )
            design_matrix = np.column_stack([np.ones(len(x)), np.cos(x), np.sin(x)])
            (intercept, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
                design_matrix, daily_pdf.kwh
            )
            expected.append(
                (
                    meter_id,
                    len(x),
                    intercept,
                    np.hypot(cos_coef, sin_coef),
                    np.sqrt(rss / len(x)),
                )
            )
    actual = values(QUERIES["seasonal_usage_model"](spark, folders["medium"]))
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_seasonal_adjustment_removes_bias_from_winter_only_year(spark):
    daily_df = spark.range(365 + 45).selectExpr(
        "1L AS meter_id",
        "date_from_unix_date(int(id)) AS day",
        "10 + 4 * cos(2 * pi() * id / 365.25) AS import_kwh",
    )
    adjusted_df = seasonal.deseasonalise(daily_df, seasonal.fit_cycles(daily_df))
    yearly_rows = values(adjusted_df, "year mean_kwh adjusted_kwh")
    assert yearly_rows[1][1] > 13 and [row[2] for row in yearly_rows] == pytest.approx(
        [10, 10]
    )


@pytest.mark.parametrize("data", ["medium", "large"])
def test_forecast_beats_previous_day_baseline_on_holdout(spark, folders, data):
    daily_pdf = usable_days(folders[data])
    holdout_start = at("2024-10-22").date()
    holdout_end = at("2024-11-04").date()
    daily_pdf["previous"] = daily_pdf.groupby("meter_id").kwh.shift()
    num_train_days = (
        (daily_pdf.day < holdout_start).groupby(daily_pdf.meter_id).transform("sum")
    )
    holdout_pdf = daily_pdf[
        daily_pdf.day.between(holdout_start, holdout_end) & (num_train_days >= 3)
    ]
    merged_pdf = holdout_pdf.merge(
        result(spark, "daily_import_forecast", folders[data]), how="outer"
    )
    assert (
        len(merged_pdf) == len(holdout_pdf) >= 200
        and (merged_pdf.actual_kwh.astype(float) == merged_pdf.kwh).all()
    )
    assert (merged_pdf.predicted_kwh >= 0).all()
    assert (
        abs(merged_pdf.kwh - merged_pdf.predicted_kwh).mean()
        < abs(merged_pdf.kwh - merged_pdf.previous).mean()
    )


def test_predictors_do_not_leak_current_or_future_values(spark, folders):
    daily_df = compute_valid_daily_imports(load_readings(spark, folders["small"]))
    cutoff = at("2024-10-28").date()
    is_holdout = F.col("day") >= cutoff
    perturbed_df = daily_df.withColumn(
        "import_kwh", F.when(is_holdout, 499).otherwise(F.col("import_kwh"))
    )
    original_features, perturbed_features = (
        values(
            forecast.with_predictors(df, cutoff)
            .where(F.col("day") <= cutoff)
            .drop("import_kwh")
        )
        for df in (daily_df, perturbed_df)
    )
    assert original_features == perturbed_features != []


def test_clustering_raises_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wattledger.models.load_shapes.MAX_ITERATIONS", 1)
    monkeypatch.setattr("wattledger.models.load_shapes.MAX_STARTS", 1)
    shapes_df = spark.range(50).selectExpr(
        "id AS meter_id", "array(sin(id), cos(id)) AS shape"
    )
    with pytest.raises(RuntimeError, match="no settled split"):
        load_shapes.cluster_shapes(shapes_df, Table(spark, str(tmp_path)))


def test_projection_extends_year_to_date_usage_to_year_end(spark, data_dir):
    projected_pdf = result(spark, "year_end_projection", data_dir)
    ytd_sql = f"""SELECT meter_id, sum(net_kwh)::DOUBLE AS curve FROM ({get_reference_sql("daily_net_use")})
        WHERE day BETWEEN '2024-01-01' AND '2024-11-04' GROUP BY ALL"""
    merged_pdf = projected_pdf.merge(query_duckdb(data_dir, ytd_sql).dropna())
    assert merged_pdf.year_to_date_kwh.values == pytest.approx(merged_pdf.curve.values)
    assert set(projected_pdf.groupby("meter_id").day.nunique()) == {57}
    assert (str(projected_pdf.day.min()), str(projected_pdf.day.max())) == (
        "2024-11-05",
        "2024-12-31",
    )
    assert (
        (projected_pdf.low_kwh <= projected_pdf.projected_kwh)
        & (projected_pdf.projected_kwh <= projected_pdf.high_kwh)
    ).all()


def test_projection_captures_seasonality_and_interval_covers_holdout(spark):
    day_expr = "explode(sequence(DATE '2021-01-01', DATE '2024-12-31')) AS day"
    noise_expr = "xxhash64(meter_id, trunc(day, 'month')) / 9.3e18"
    seasonal_expr = "0.4 * cos(2 * pi() * dayofyear(day) / 365)"
    daily_df = (
        spark.range(200)
        .selectExpr("id AS meter_id", day_expr)
        .where("meter_id >= 50 OR year(day) = 2024")
        .selectExpr(
            "*",
            f"(5 + meter_id / 20) * (1 + {seasonal_expr} + 0.1 * {noise_expr}) AS kwh",
        )
    )
    readings_df = daily_df.selectExpr("*", "explode(array(0, 1)) AS edge").selectExpr(
        "meter_id",
        "timestamp_seconds(unix_date(day) * 86400L + edge) AS tm",
        "CAST(edge * kwh AS decimal(18,3)) AS p1",
        *(f"0 AS {name}" for name in ("net", "p2", "n1", "n2")),
    )
    projected_df = projection.project_year_end(
        summarize_readings(readings_df, UTC_DAYS), at("2024-10-01")
    )
    actual_df = (
        daily_df.where("year(day) = 2024")
        .groupBy("meter_id")
        .agg(F.sum("kwh").alias("actual"))
    )
    year_end_pdf = (
        projected_df.where("day = DATE '2024-12-31'")
        .join(actual_df, "meter_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        abs(year_end_pdf.projected_kwh - year_end_pdf.actual)
        / (year_end_pdf.actual - year_end_pdf.year_to_date_kwh)
    ).mean() < 0.08
    assert (
        0.7
        <= year_end_pdf.actual.between(
            year_end_pdf.low_kwh, year_end_pdf.high_kwh
        ).mean()
        <= 0.92
    )


@pytest.mark.parametrize("today", ["2023-07-05", "2023-11-05"])
def test_projection_beats_run_rate_baseline_in_backtest(spark, folders, today):
    rates_sql = f"""
        SELECT meter_id, avg(net_kwh) FILTER (day < '{today}') AS recent,
            avg(net_kwh) FILTER (day >= '{today}') AS rest
        FROM ({get_reference_sql("daily_net_use")})
        WHERE day BETWEEN DATE '{today}' - 28 AND '2023-12-31' AND abs(net_kwh) < 500
        GROUP BY meter_id HAVING count(*) FILTER (day >= '{today}') >= 8"""
    projected_pdf = result(
        spark, "year_end_projection", folders["large"], now=at(today)
    )
    year_end_pdf = (
        projected_pdf[projected_pdf.day == projected_pdf.day.max()]
        .merge(query_duckdb(folders["large"], rates_sql))
        .dropna()
    )
    actual = (
        year_end_pdf.year_to_date_kwh + projected_pdf.day.nunique() * year_end_pdf.rest
    )
    baseline = (
        year_end_pdf.year_to_date_kwh
        + projected_pdf.day.nunique() * year_end_pdf.recent
    )
    assert (
        abs(year_end_pdf.projected_kwh - actual).mean()
        < 0.85 * abs(baseline - actual).mean()
    )
    assert actual.between(year_end_pdf.low_kwh, year_end_pdf.high_kwh).mean() >= 0.7

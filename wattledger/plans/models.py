"""Consumption models fitted to the meter readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.periods import LOCAL_ZONE, UTC_DAYS
from wattledger.models import (
    forecast,
    load_shapes,
    missing_days,
    projection,
    seasonal,
    standby,
)
from wattledger.operators.summaries import summarize_readings
from wattledger.operators.usage import compute_valid_daily_imports
from wattledger.plans.common import NOW
from wattledger.sources.dataset import load_readings
from wattledger.sources.folders import materialize, new_workspace_path
from wattledger.sources.table import Table, create_or_replace_table


def standby_power_clipped(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate each meter's night-time standby load, excluding appliance bursts and spikes."""
    return standby.estimate_standby_power(load_readings(spark, data_dir), zone)


def load_shape_clusters(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Group meters into four clusters by daily load shape."""
    shapes = load_shapes.load_shapes(load_readings(spark, data_dir), zone)
    return load_shapes.cluster_shapes(
        shapes, Table(spark, new_workspace_path(spark, "shape-centres"))
    )


def missing_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily import over each meter's active date range, including missing days."""
    return missing_days.estimate_days(
        compute_valid_daily_imports(load_readings(spark, data_dir))
    )


def seasonal_usage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each meter's yearly seasonal model; return its baseline, amplitude and RMSE."""
    seasonal_models = seasonal.fit_cycles(
        compute_valid_daily_imports(load_readings(spark, data_dir))
    )
    model_table = create_or_replace_table(
        seasonal_models, new_workspace_path(spark, "yearly-cycles")
    )
    return model_table.read().select(
        "meter_id", "days", "base_kwh", "swing_kwh", "rmse"
    )


def season_adjusted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's raw and seasonally adjusted mean daily import per year."""
    daily_imports = materialize(
        compute_valid_daily_imports(load_readings(spark, data_dir)), "usable-days"
    )
    return seasonal.deseasonalise(daily_imports, seasonal.fit_cycles(daily_imports))


def daily_import_forecast(
    spark: SparkSession, data_dir: str, now: datetime = NOW, test_days: int = 14
) -> DataFrame:
    """Backtest day-ahead forecasts on the last `test_days` full days, training on earlier days."""
    today = UTC_DAYS.period_at(now)
    first_test_day = UTC_DAYS.shift(today, -test_days)
    last_test_day = UTC_DAYS.shift(today, -1)
    daily_imports = compute_valid_daily_imports(load_readings(spark, data_dir))
    return forecast.backtest(
        daily_imports,
        first_test_day,
        last_test_day,
        new_workspace_path(spark, "forecast"),
    )


def year_end_projection(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Project this year's cumulative net usage to 31 December, with an 80% prediction interval."""
    daily_summary = materialize(
        summarize_readings(load_readings(spark, data_dir), UTC_DAYS), "daily-summary"
    )
    return projection.project_year_end(daily_summary, now)

"""Day-ahead forecast of a meter's import, as a weighted average of four lagged predictors.

The weights are shared by all meters, are non-negative and sum to one, so predictions stay within
each meter's recent range. They are fitted to minimise absolute error, which is robust to outliers.
"""

import logging
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.sources.folders import materialize
from wattledger.sources.table import create_or_replace_table

log = logging.getLogger(__name__)

MIN_TRAINING_DAYS = 3

# Grid search resolution: weights are multiples of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 5


def _trailing_median_sql(window_days: int) -> str:
    values = f"sort_array(slice(earlier, 1, {window_days}))"
    count = f"least(size(earlier), {window_days})"
    return f"({values}[({count} - 1) div 2] + {values}[{count} div 2]) / 2"


# SQL expressions over `earlier`: the meter's import on previous usable days, newest first.
PREDICTORS = {
    "previous_day": "earlier[0]",
    "median_of_3": _trailing_median_sql(3),
    "median_of_7": _trailing_median_sql(7),
    "median_of_28": _trailing_median_sql(28),
}


def backtest(
    usable_days: DataFrame, test_start: date, test_end: date, output_dir: str
) -> DataFrame:
    """Train on the days before `test_start`, then make day-ahead predictions through `test_end`.

    The model is written to `<output_dir>/model` and read back for prediction. Its error and that
    of the previous-day baseline are logged and written to `<output_dir>/errors`.
    """
    day = F.col("day")
    examples = materialize(
        with_predictors(usable_days.filter(day <= test_end), test_start), "examples"
    )
    model_table = create_or_replace_table(
        fit_blend(examples.filter(day < test_start)), f"{output_dir}/model"
    )
    test_examples = examples.filter(
        (day >= test_start) & (F.col("learning_days") >= MIN_TRAINING_DAYS)
    )
    predictions = predict(test_examples, model_table.rows())
    metrics_table = create_or_replace_table(
        evaluate_predictions(predictions), f"{output_dir}/errors"
    )
    log.info("forecast errors: %s", metrics_table.rows().first().asDict())
    return predictions.selectExpr(
        "meter_id", "day", "import_kwh AS actual_kwh", "predicted_kwh"
    )


def with_predictors(usable_days: DataFrame, training_cutoff: date) -> DataFrame:
    """Add predictors computed from earlier days only, dropping each meter's first day.

    `learning_days` counts the meter's days before `training_cutoff`.
    """
    trailing_window = (
        "PARTITION BY meter_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING"
    )
    return (
        usable_days.selectExpr(
            "*",
            f"reverse(collect_list(double(import_kwh)) OVER ({trailing_window})) AS earlier",
            f"count_if(day < DATE '{training_cutoff}') OVER (PARTITION BY meter_id) AS learning_days",
        )
        .filter("size(earlier) > 0")
        .selectExpr(
            "* EXCEPT (earlier)",
            *(f"{sql} AS {name}" for name, sql in PREDICTORS.items()),
        )
    )


def fit_blend(examples: DataFrame) -> DataFrame:
    """Grid search the predictor weights in a single pass and return the best set as one row.

    With no examples, or on a tie, prefer the highest weight for `previous_day`.
    """
    weight_grid = [
        [step / WEIGHT_STEPS for step in steps]
        for steps in product(range(WEIGHT_STEPS, -1, -1), repeat=len(PREDICTORS))
        if sum(steps) == WEIGHT_STEPS
    ]
    errors_sql = ", ".join(
        f"nvl(sum(abs(import_kwh - ({_blend_sql(weights)}))), 0)"
        for weights in weight_grid
    )
    weights_sql = ", ".join(
        f"array({', '.join(f'{w}D' for w in weights)})" for weights in weight_grid
    )
    return (
        examples.selectExpr(f"array({errors_sql}) AS errors")
        .selectExpr(
            f"array({weights_sql})[array_position(errors, array_min(errors)) - 1] AS best"
        )
        .selectExpr(*(f"best[{i}] AS {name}" for i, name in enumerate(PREDICTORS)))
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_kwh` using the single row of weights returned by `fit_blend`."""
    weights = model.select(*PREDICTORS).first()
    return examples.withColumn("predicted_kwh", F.expr(_blend_sql(list(weights))))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the previous-day baseline."""
    return predictions.selectExpr(
        "count(*) AS days",
        "avg(abs(import_kwh - predicted_kwh)) AS model_error_kwh",
        "avg(abs(import_kwh - previous_day)) AS previous_day_error_kwh",
    )


def _blend_sql(weights: list[float]) -> str:
    return " + ".join(f"{w}D * {name}" for w, name in zip(weights, PREDICTORS) if w)

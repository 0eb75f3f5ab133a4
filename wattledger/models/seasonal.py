"""Annual seasonality of each meter's daily import: an intercept plus cosine and sine terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANGLE_EXPR = "2 * pi() * unix_date(day) / 365.25D"


def fit_cycles(usable_days: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit least-squares coefficients for meters with data in at least `min_months` calendar months.

    The fit needs only means and covariances, so all meters are solved in one aggregation.
    """
    moments = (
        usable_days.selectExpr(
            "*",
            "double(import_kwh) AS y",
            f"cos({_ANGLE_EXPR}) AS c",
            f"sin({_ANGLE_EXPR}) AS s",
        )
        .groupBy("meter_id")
        .agg(
            F.expr("int(count(*)) AS days"),
            F.expr("bit_count(bit_or(1 << month(day))) AS months"),
            *(F.expr(f"avg({a}) AS mean_{a}") for a in "ycs"),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in "cc cs ss cy sy yy".split()
            ),
        )
    )
    return (
        moments.filter(F.col("months") >= min_months)
        .selectExpr(
            "*",
            "(cy * ss - sy * cs) / (cc * ss - cs * cs) AS cos_kwh",
            "(sy * cc - cy * cs) / (cc * ss - cs * cs) AS sin_kwh",
        )
        .selectExpr(
            "meter_id",
            "days",
            "mean_y - cos_kwh * mean_c - sin_kwh * mean_s AS base_kwh",
            "cos_kwh",
            "sin_kwh",
            "hypot(cos_kwh, sin_kwh) AS swing_kwh",
            "sqrt(greatest(yy - cos_kwh * cy - sin_kwh * sy, 0)) AS rmse",
        )
    )


def deseasonalise(usable_days: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return the raw and seasonally adjusted mean daily import per fitted meter and year.

    The adjustment makes years with only winter or only summer data comparable.
    """
    seasonal_sql = f"cos_kwh * cos({_ANGLE_EXPR}) + sin_kwh * sin({_ANGLE_EXPR})"
    return (
        usable_days.join(
            coefficients.select("meter_id", "cos_kwh", "sin_kwh"), "meter_id"
        )
        .groupBy("meter_id", F.year("day").alias("year"))
        .agg(
            F.expr("int(count(*)) AS days"),
            F.expr("avg(double(import_kwh)) AS mean_kwh"),
            F.expr(f"avg(double(import_kwh) - ({seasonal_sql})) AS adjusted_kwh"),
        )
    )

"""Readings as time series points, deduplicated to the minimum value per meter and timestamp."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS
from wattledger.operators.ranges import filter_timestamped_readings

# Widest window allowed over points. Partitioning by meter alone would put a hot meter in one task.
METER_DAY_WINDOW = "PARTITION BY meter_id, day ORDER BY tm"


def deduplicate_points(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each column's minimum non-null value per meter and timestamp, and add the UTC `day`."""
    return (
        filter_timestamped_readings(readings)
        .groupBy("meter_id", "tm")
        .agg(*(F.expr(f"min({name}) AS {name}") for name in columns))
        .withColumn("day", UTC_DAYS.period_of("tm"))
    )


def build_register_columns(
    registers: Sequence[str], measure_templates: Mapping[str, str]
) -> list[Column]:
    """Build `<measure>_<register>` columns from SQL templates, with `{r}` as the register name."""
    return [
        F.expr(f"{template.format(r=register)} AS {measure}_{register}")
        for register in registers
        for measure, template in measure_templates.items()
    ]


def unpivot_registers(
    df: DataFrame,
    keys: Sequence[str],
    registers: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Unpivot `<measure>_<register>` columns into one row per `register`.

    Registers stay in wide format through the large shuffles and are only unpivoted at the end.
    """
    stack_args = ", ".join(
        ", ".join([f"'{register}'", *(f"{measure}_{register}" for measure in measures)])
        for register in registers
    )
    output_columns = ", ".join(["register", *measures])
    return df.selectExpr(
        *keys, f"stack({len(registers)}, {stack_args}) AS ({output_columns})"
    )


def get_block_boundary_points(readings: DataFrame, block: Column) -> DataFrame:
    """Return the first point in each meter's time block and the last point before that block.

    The output has `block`, `after_tm` and `after_net`, plus `before_block`, `before_tm` and
    `before_net`, which are null for a meter's first block. Only two points per block are shuffled.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("block")
    return (
        filter_timestamped_readings(readings)
        .groupBy(block.alias("block"), "meter_id")
        .agg(
            F.expr("min(struct(tm, net IS NULL, net)) AS opening"),
            F.expr("max(struct(tm, -net AS negated)) AS closing"),
        )
        .withColumn("previous", F.lag(F.struct("block", "closing")).over(meter_window))
        .selectExpr(
            "meter_id",
            "block",
            "opening.tm AS after_tm",
            "opening.net AS after_net",
            "previous.block AS before_block",
            "previous.closing.tm AS before_tm",
            "-previous.closing.negated AS before_net",
        )
    )

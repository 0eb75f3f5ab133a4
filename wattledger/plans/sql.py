"""Reusable DuckDB SQL fragments for building each query's SQL definition."""

from wattledger.functions.periods import LOCAL_ZONE, UTC
from wattledger.schema import COUNTERS, INGESTED_VALUES, VALUE_TYPES, VALUES

NOW = "TIMESTAMPTZ '2024-11-05 12:00:00+00'"
BUILT_AT = "TIMESTAMPTZ '2024-10-20 00:00:00+00'"
EARLIER_READINGS = f"(SELECT * FROM meter_readings WHERE loaded_at < {BUILT_AT})"

ALL_VALUES = ", ".join(VALUES)
INGESTED = ", ".join(INGESTED_VALUES)
COUNTER_ENDS = ", ".join(f"first_{name}, last_{name}" for name in COUNTERS)
LOCAL_TM = f"timezone('{LOCAL_ZONE}', tm)"


def period(grain: str, zone: str = UTC, column: str = "tm") -> str:
    """Build an expression that truncates a timestamp to `grain`, as wall-clock time in `zone`."""
    return f"date_trunc('{grain}', timezone('{zone}', {column}))::TIMESTAMP"


def interval_start(seconds: int, column: str = "tm") -> str:
    """Build an expression for the start of the epoch-aligned bucket containing a timestamp."""
    bucket_start = f"time_bucket(to_seconds({seconds}), timezone('UTC', {column}), TIMESTAMP '1970-01-01')"
    return f"timezone('UTC', {bucket_start})"


def ascending(columns: str) -> str:
    """Build an ascending, nulls-first ORDER BY list from comma-separated columns."""
    return ", ".join(f"{name} NULLS FIRST" for name in columns.split(", "))


def descending(columns: str) -> str:
    """Build a descending, nulls-last ORDER BY list, the reverse of `ascending`."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def ends(
    grain: str,
    zone: str = UTC,
    source: str = "meter_readings",
    order: str = "tm, net, p1, p2, n1, n2",
) -> str:
    """Build a subquery for the first and last readings per meter and wall-clock `period`."""
    readings_with_period = (
        f"SELECT *, {period(grain, zone)} AS period FROM {source} WHERE tm IS NOT NULL"
    )
    row_number_prefix = "row_number() OVER (PARTITION BY meter_id, period ORDER BY"
    boundary_columns = ", ".join(
        f"f.{name} AS first_{name}, l.{name} AS last_{name}"
        for name in order.split(", ")
    )
    return f"""(
        SELECT meter_id, period, {boundary_columns}
        FROM (FROM ({readings_with_period}) QUALIFY {row_number_prefix} {ascending(order)}) = 1) f
        JOIN (FROM ({readings_with_period}) QUALIFY {row_number_prefix} {descending(order)}) = 1) l USING (meter_id, period)
    )"""


def summary(grain: str, source: str = "meter_readings") -> str:
    """Build a query that summarizes the readings in `source` per meter and UTC period."""
    period_start = f"timezone('UTC', period) AS {grain}"
    return f"SELECT meter_id, {period_start}, {COUNTER_ENDS} FROM {ends(grain, source=source)}"


def filled(
    grain: str, first_period: str, last_period: str, period_boundaries: str
) -> str:
    """Build a FROM clause that left joins a spine of all meters and periods to boundary values."""
    series = f"generate_series(TIMESTAMP '{first_period}', TIMESTAMP '{last_period}', INTERVAL 1 {grain})"
    return f"""(
        SELECT meter_id, unnest({series}) AS period
        FROM (SELECT DISTINCT meter_id FROM meter_readings)
    ) LEFT JOIN {period_boundaries} USING (meter_id, period)"""


def cast_energy(expression: str) -> str:
    """Cast an expression to the decimal type used for energy in reports."""
    return f"({expression})::DECIMAL(28, 3)"


def delta(counter: str) -> str:
    """Build an expression for a counter's last value minus its first."""
    return f"({cast_energy(f'last_{counter}')} - first_{counter})"


def sum_deltas(*counters: str, sign: str = "") -> str:
    """Build an expression that sums counter deltas, treating null deltas as zero."""
    return cast_energy(
        sign
        + "("
        + " + ".join(f"coalesce({delta(counter)}, 0)" for counter in counters)
        + ")"
    )


IMPORT = sum_deltas("p1", "p2")
EXPORT = sum_deltas("n1", "n2")
ENERGY_FLOW_COLUMNS = (
    f"{IMPORT} AS from_net, {sum_deltas('n1', 'n2', sign='-')} AS to_net"
)
NET_USE = cast_energy(f"{delta('p1')} + {delta('p2')} - {delta('n1')} - {delta('n2')}")

VALID_DAILY_IMPORTS = f"""(
    SELECT meter_id, period::DATE AS day, {IMPORT} AS import_kwh FROM {ends("day")}
    WHERE {IMPORT} > 0 AND {IMPORT} <= 500
)"""

POWER_POINTS = """(
    SELECT meter_id, tm, min(pwr) AS pwr FROM meter_readings
    WHERE tm IS NOT NULL AND pwr IS NOT NULL GROUP BY ALL
)"""


def number(field: str) -> str:
    """Build an expression casting a JSON field of `reading` to its column type, null on failure."""
    raw_value = f"json_extract_string(reading, '$.{field}')"
    sql_type = VALUE_TYPES[field].simpleString()
    rounded = (
        raw_value
        if sql_type.startswith("decimal")
        else f"TRY_CAST({raw_value} AS DECIMAL(19, 0))"
    )
    return f"TRY_CAST({rounded} AS {sql_type})"


def is_number(field: str) -> str:
    """Build a predicate that checks whether a field of `reading` is an unquoted JSON number."""
    return f"json_type(reading, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _is_null_or_valid_number(field: str) -> str:
    json_type = f"coalesce(json_type(reading, '$.{field}'), 'NULL')"
    return f"({json_type} = 'NULL' OR {is_number(field)} AND {field} IS NOT NULL)"


DECODED_POLLS = f"""(
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN document IS NULL THEN 'json'
        WHEN json_type(reading) IS DISTINCT FROM 'OBJECT' THEN 'shape'
        WHEN tm IS NULL THEN 'time'
        WHEN NOT ({" AND ".join(_is_null_or_valid_number(name) for name in INGESTED_VALUES)}) THEN 'value'
    END AS reason
    FROM (
        SELECT *,
            json_extract(document, '$[0]') AS reading,
            CASE WHEN json_type(reading, '$.tm') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(reading, '$.tm') AS BIGINT) END AS seconds,
            to_timestamp(CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN seconds END) AS tm,
            {", ".join(f"{number(name)} AS {name}" for name in INGESTED_VALUES)}
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
              FROM meter_polls)
    )
)"""

ACCEPTED_POLLS = f"""(
    SELECT meter_id, seq, tm, {INGESTED} FROM {DECODED_POLLS} WHERE reason IS NULL
    QUALIFY tm IS DISTINCT FROM lag(tm) OVER (PARTITION BY meter_id ORDER BY seq)
)"""


def missing(source: str, target: str, order: str) -> str:
    """Build an anti-join subquery for `source` readings that are missing from `target`.

    Deduplicates by meter and timestamp, keeping the first row in ascending `order`.
    """
    return f"""(
        SELECT * FROM {source} s WHERE tm IS NOT NULL
            AND NOT EXISTS (FROM {target} t WHERE t.meter_id = s.meter_id AND t.tm = s.tm)
        QUALIFY row_number() OVER (PARTITION BY meter_id, tm ORDER BY {ascending(order)}) = 1
    )"""

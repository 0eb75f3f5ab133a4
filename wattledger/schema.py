"""Table schemas and the column groups used by jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()
_AMOUNT = DecimalType(18, 3)


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


VALUE_TYPES: dict[str, DataType] = {
    "net": _AMOUNT,  # net counter in kWh, normally p1 + p2 - n1 - n2
    "pwr": _INT,  # power in watts, negative while exporting
    "ts0": _LONG,  # side-input timestamp
    "cs0": _AMOUNT,  # side-input counter
    "ps0": _INT,  # side-input power
    "p1": _AMOUNT,  # import counter, low tariff
    "p2": _AMOUNT,  # import counter, normal tariff
    "n1": _AMOUNT,  # export counter, low tariff
    "n2": _AMOUNT,  # export counter, normal tariff
    "gas": _AMOUNT,  # gas counter in cubic metres
    "gts": _LONG,  # gas counter timestamp
    "wtr": _AMOUNT,  # water counter
    "wts": _LONG,  # water counter timestamp
}

READING_KEY = ("meter_id", "tm")
VALUES = tuple(VALUE_TYPES)
INGESTED_VALUES = ("net", "pwr", "p1", "p2", "n1", "n2", "gas")
DROPPED_VALUES = tuple(name for name in VALUES if name not in INGESTED_VALUES)
IMPORT_REGISTERS = ("p1", "p2")
EXPORT_REGISTERS = ("n1", "n2")
REGISTERS = IMPORT_REGISTERS + EXPORT_REGISTERS
COUNTERS = ("net", *REGISTERS)

# Each copy of the readings table generates these columns itself; they are not replicated.
SURROGATE_KEYS = ("id", "uid", "seq")
GENERATED_COLUMNS = (*SURROGATE_KEYS, "loaded_at")

BASE_READINGS = _struct(meter_id=_LONG, tm=_INSTANT, **VALUE_TYPES)
READINGS = _struct(
    meter_id=_LONG, tm=_INSTANT, **VALUE_TYPES, loaded_at=_INSTANT, id=_LONG
)
KEYED_READINGS = _struct(
    id=_LONG, uid=_TEXT, meter_id=_LONG, tm=_INSTANT, **VALUE_TYPES, loaded_at=_INSTANT
)
POLLED_READINGS = _struct(
    meter_id=_LONG, seq=_LONG, tm=_INSTANT, **VALUE_TYPES, loaded_at=_INSTANT
)
POLLS = _struct(
    meter_id=_LONG, seq=_LONG, polled_at=_INSTANT, http_status=_INT, body=_TEXT
)
ORDERS = _struct(id=_LONG, created=_INSTANT, status_name=_TEXT, order_type=_TEXT)
RECORDS = _struct(id=_LONG, payload=_TEXT, updated_at=_INSTANT)
CHANGES = _struct(
    change_seq=_LONG,
    node_name=_TEXT,
    op=_TEXT,
    id=_LONG,
    payload=_TEXT,
    updated_at=_INSTANT,
    origin=_TEXT,
)
REFRESH_JOBS = _struct(
    job_id=_LONG,
    application_name=_TEXT,
    proc_name=_TEXT,
    hypertable_name=_TEXT,
    schedule_seconds=_LONG,
)
REFRESH_RUNS = _struct(
    run_id=_LONG,
    job_id=_LONG,
    start_time=_INSTANT,
    finish_time=_INSTANT,
    succeeded=BooleanType(),
    err_message=_TEXT,
)

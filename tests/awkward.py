"""Small synthetic test tables covering every edge case the schemas allow."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import create_arrow_table, at
from wattledger.schema import COUNTERS
from wattledger.sources.dataset import SCHEMAS, get_parquet_path

# Extreme timestamps, followed by rule boundaries: midnights, DST transitions and range bounds.
BOUNDARY_TIMESTAMPS = """
    0001-01-09T00:00 1582-10-10T00:00 9990-01-01T00:00
    1969-12-31T23:00 2000-01-01T00:00 2019-01-01T00:00 2022-10-28T00:00 2023-01-01T00:00
    2023-03-01T00:00 2023-10-31T23:00 2024-02-29T23:00 2024-03-31T01:00 2024-03-31T22:00
    2024-06-30T22:00 2024-09-01T00:00 2024-10-14T22:00 2024-10-20T00:00 2024-10-22T09:30
    2024-10-27T00:30 2024-10-29T12:00 2024-10-31T23:00 2024-11-04T12:00 2024-11-04T23:00
    2024-11-05T12:00 2024-12-31T23:00
""".split()
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 900, 3600, 7200, 43200, 86400, 172800)
]
LOAD_DELAYS = [
    timedelta(hours=h)
    for h in (-30, 0, 0, 0.01, 1, 1, 2, 24, 25, 90 * 24, 740 * 24, 20000)
]
MAX_AMOUNT = Decimal("999999999999999.999")
AMOUNTS = [
    None,
    None,
    0,
    MAX_AMOUNT,
    -MAX_AMOUNT,
    *(Decimal(n) / 8 for n in range(1, 400, 13)),
    600,
]
POWER_VALUES = [None, 0, -1, 100, 100, 101, 250, -900, 2**31 - 1, -(2**31)]
METER_IDS = [7, 7, 7, 7, -3, 0, 12, 2**63 - 1]
LABELS = [None, "", "new", "New", "new ", "café", "café", 'a "b"\nc']
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "[0]",
    '{"tm":5}',
    '[{"tm":',
    '[{"tm":"5"}]',
]


def tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate all nine tables, keyed by name."""
    rng = Random(seed)
    primary_rows = _generate_readings(rng)
    rows_by_table = {
        "meter_readings": primary_rows,
        "replica_readings": _replica(rng, primary_rows),
        "meter_polls": _generate_polls(rng),
        "connection_orders": _generate_orders(rng),
        "node_a_records": _records(rng),
        "node_b_records": _records(rng),
        "record_changes": _generate_changes(rng),
        "refresh_jobs": _generate_jobs(rng),
        "refresh_runs": _generate_runs(rng),
    }
    return {
        name: create_arrow_table(SCHEMAS[name], rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def write_tables(tables_by_name: dict[str, pa.Table], data_dir: Path) -> str:
    """Write the tables to a data directory as Parquet and return its path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, get_parquet_path(str(data_dir), name))
    return str(data_dir)


def _random_timestamp(rng: Random, boundaries: list[str] = BOUNDARY_TIMESTAMPS):
    return at(rng.choice(boundaries)) + rng.choice((-1, 1)) * rng.choice(TIME_OFFSETS)


def _randomly_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 6)


def _generate_reading(rng: Random, meter_id: int) -> dict:
    timestamp = _random_timestamp(rng)
    return {
        "meter_id": meter_id,
        "tm": _randomly_null(rng, timestamp),
        "pwr": rng.choice(POWER_VALUES),
        "ts0": rng.choice((None, 1, 2)),
        "loaded_at": timestamp + rng.choice(LOAD_DELAYS),
        "id": rng.choice((None, rng.randrange(-5, 400))),
        **{name: rng.choice(AMOUNTS) for name in (*COUNTERS, "gas", "wtr")},
    }


def _generate_readings(rng: Random) -> list[dict]:
    rows = [_generate_reading(rng, rng.choice(METER_IDS)) for _ in range(700)]
    rows += [row | {"n2": 1, "wts": 9} for row in rng.sample(rows, 40)]
    rows += [
        row | {"loaded_at": _random_timestamp(rng)} for row in rng.sample(rows, 40)
    ]
    rows += [
        _generate_reading(rng, 20) | {"tm": None},
        _generate_reading(rng, 21) | {"tm": at("2024-10-30")},
    ]
    counter = 0
    for step in range(400):
        timestamp = at("2024-08-15") + timedelta(hours=5 * step)
        counter += {11: 9, 23: Decimal("0.1")}.get(timestamp.day, rng.choice((1, 1, 2)))
        regular_reading = {
            "tm": timestamp,
            "loaded_at": timestamp,
            "p1": counter,
            "net": counter,
            "pwr": step % 24,
        }
        rows.append(regular_reading | {"meter_id": 30, "p2": 0, "n1": 0, "n2": 0})
    return _with_duplicates(rng, rows)


def _replica(rng: Random, primary_rows: list[dict]) -> list[dict]:
    replicated_rows = [
        row for row in primary_rows if row["meter_id"] != 12 and rng.random() < 0.55
    ]
    rows = [
        row | {"loaded_at": row["loaded_at"] + rng.choice(LOAD_DELAYS)}
        for row in replicated_rows
    ]
    rows += [_generate_reading(rng, rng.choice((7, 0, 40))) for _ in range(80)]
    return [row | {"id": 3 * n, "uid": f"A{3 * n}"} for n, row in enumerate(rows)]


def _generate_polls(rng: Random) -> list[dict]:
    rows = []
    for meter_id, num_polls, failure_rate in (
        (7, 300, 0.4),
        (-3, 60, 0.1),
        (50, 40, 0.7),
        (51, 9, 1),
    ):
        seq, epoch_seconds = -2000, 0
        for _ in range(num_polls):
            seq += rng.choice((1, 1, 2, 300, 10**9))
            epoch_seconds = rng.choice(
                (
                    epoch_seconds,
                    epoch_seconds,
                    int(_random_timestamp(rng, BOUNDARY_TIMESTAMPS[-10:]).timestamp()),
                )
            )
            counters = {
                name: round(rng.uniform(-9, 9), 4) for name in ("p1", "n2", "net")
            }
            power = rng.choice((1, 2.5, -2.5, 7, 8, None, True, "7", 2**31))
            separators = rng.choice(((",", ":"), (", ", ": ")))
            body = json.dumps(
                [{"tm": epoch_seconds, "pwr": power, **counters}], separators=separators
            )
            failed = rng.random() < failure_rate
            rows.append(
                {
                    "meter_id": meter_id,
                    "seq": seq,
                    "polled_at": _random_timestamp(rng),
                    "http_status": rng.choice((None, 500)) if failed else 200,
                    "body": (
                        rng.choice(MALFORMED_BODIES) if rng.random() < 0.15 else body
                    ),
                }
            )
    return _with_duplicates(rng, rows)


def _generate_orders(rng: Random) -> list[dict]:
    return [
        {
            "id": rng.choice((None, 1, n, n, n)),
            "created": _randomly_null(rng, _random_timestamp(rng)),
            "status_name": rng.choice(LABELS),
            "order_type": rng.choice(LABELS[:3]),
        }
        for n in range(400)
    ]


def _generate_record(rng: Random, record_id: int) -> dict:
    updated_at = at("2024-10-01") + timedelta(days=rng.randrange(3))
    return {
        "id": record_id,
        "payload": rng.choice(LABELS[1:]),
        "updated_at": updated_at,
    }


def _records(rng: Random) -> list[dict]:
    return [_generate_record(rng, n) for n in rng.sample(range(60), 40)]


def _generate_changes(rng: Random) -> list[dict]:
    rows = [
        _generate_record(rng, rng.choice((1, rng.randrange(80), rng.randrange(80))))
        | {
            "change_seq": seq * 97,
            "node_name": rng.choice("aaabA"),
            "op": rng.choice("IIUUUDDiX"),
            "payload": rng.choice(LABELS),
            "origin": rng.choice((None, None, None, None, "a", "b", "")),
        }
        for seq in rng.sample(range(-100, 3000), 400)
    ]
    return _with_duplicates(rng, rows)


def _generate_jobs(rng: Random) -> list[dict]:
    names = [
        None,
        "monthly_energy_summary",
        "daily_energy_summary",
        "x monthly-energy summary",
    ]
    return [
        {
            "job_id": n,
            "application_name": rng.choice([*names, "Monthly_energy_summary"]),
            "proc_name": rng.choice(
                (None, "policy_refresh_continuous_aggregate", "other")
            ),
            "hypertable_name": rng.choice([*names, "monthly_energy_summary "]),
            "schedule_seconds": rng.choice((None, 0, -5, 900, 86400, 2**63 - 1)),
        }
        for n in range(30)
    ]


def _generate_runs(rng: Random) -> list[dict]:
    return [
        {
            "run_id": n * 40_000 - 10**6,
            "job_id": rng.choice((1, rng.randrange(5, 40))),
            "start_time": _randomly_null(
                rng, _random_timestamp(rng, BOUNDARY_TIMESTAMPS[-5:])
            ),
            "finish_time": _randomly_null(
                rng, _random_timestamp(rng, BOUNDARY_TIMESTAMPS[-5:-1])
            ),
            "succeeded": rng.choice((None, True, False, False, False)),
            "err_message": rng.choice(LABELS),
        }
        for n in range(400)
    ]

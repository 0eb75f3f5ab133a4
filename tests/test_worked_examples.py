"""Check queries against hand-calculated results on small inputs with ties, nulls and boundary values."""

import pyarrow.parquet as pq
import pytest

from tests.rows import create_arrow_table, values
from wattledger.plans.catalog import QUERIES
from wattledger.sources.dataset import SCHEMAS, get_parquet_path

ROW_DEFAULTS = {"meter_id": 1, "node_name": "a", "http_status": 200}
ROW_DEFAULTS |= dict.fromkeys(("loaded_at", "polled_at", "updated_at"), "2024-01-01")
JAN, FEB = "2024-01-01", "2024-02-01"


class ExampleDataset:
    """Write small Parquet test tables to a folder and run catalog queries against them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def given(self, table_name: str, columns: str, *rows: tuple) -> None:
        records = (
            ROW_DEFAULTS | dict(zip(columns.split(), row, strict=True)) for row in rows
        )
        pq.write_table(
            create_arrow_table(SCHEMAS[table_name], records),
            get_parquet_path(self.folder, table_name),
        )

    def readings(self, columns: str, *rows: tuple) -> None:
        self.given("meter_readings", columns, *rows)

    def result(self, query_name: str, columns: str = "*") -> list[tuple]:
        return values(QUERIES[query_name](self.spark, self.folder), columns)


@pytest.fixture
def example(spark, tmp_path):
    return ExampleDataset(spark, tmp_path)


def january_timestamp(day: int, time_of_day: str = "") -> str:
    return f"2024-01-{day:02} {time_of_day}".strip()


def test_usage_lost_between_days(example):
    example.readings(
        "tm net",
        *[
            (january_timestamp(1), 10),
            (january_timestamp(1), 9),
            (january_timestamp(1, "23:59"), 12),
        ],
        *[
            (january_timestamp(2), 15),
            (january_timestamp(2, "12:00"), None),
            (january_timestamp(31, "23:59"), 20),
        ],
        *[(FEB, None), (None, 99)],
    )
    actual = example.result("usage_lost_between_days")
    assert actual == [(1, JAN, 11, 3, 2, 8), (1, FEB, None, 0, 0, None)]


def test_reset_aware_monthly_usage(example):
    rows = [
        (january_timestamp(1), 10),
        (january_timestamp(2), 14),
        (january_timestamp(2), 13),
        (january_timestamp(3), 0),
        (january_timestamp(4), None),
        (january_timestamp(5), 2),
    ]
    example.readings("tm p1", *rows, (FEB, 7), (None, 50))
    actual = example.result("reset_aware_monthly_usage")
    assert actual == [(1, "p1", JAN, 3, 1), (1, "p1", FEB, 5, 0)]


def test_midnight_counter_estimates(example):
    example.readings(
        "tm net",
        *[
            (january_timestamp(1, "22:00"), 10),
            (january_timestamp(1, "22:00"), 11),
            (january_timestamp(1, "22:30"), None),
        ],
        *[
            (january_timestamp(2, "02:00"), 14),
            (january_timestamp(4, "02:00"), 62),
            (january_timestamp(6, "23:00"), 70),
        ],
    )
    assert example.result(
        "midnight_counter_estimates", "day before_tm after_tm net_estimate"
    ) == [
        (
            january_timestamp(2),
            january_timestamp(1, "22:00"),
            january_timestamp(2, "02:00"),
            11,
        ),
        (
            january_timestamp(3),
            january_timestamp(2, "02:00"),
            january_timestamp(4, "02:00"),
            35,
        ),
        (
            january_timestamp(4),
            january_timestamp(2, "02:00"),
            january_timestamp(4, "02:00"),
            59,
        ),
        (
            january_timestamp(7),
            january_timestamp(6, "23:00"),
            january_timestamp(6, "23:00"),
            70,
        ),
    ]


def test_fleet_usage_totals(example):
    final_counters = {1: (500, None), 2: (500.001, 0), 3: (1, 2), 4: (2, 2), 5: (1, -1)}
    example.readings(
        "meter_id tm p1 n1",
        *((meter, january_timestamp(1, "10:00"), 0, 0) for meter in final_counters),
        *(
            (meter, january_timestamp(1, "22:59"), *counters)
            for meter, counters in final_counters.items()
        ),
        (1, january_timestamp(1, "23:00"), 900, 0),
    )
    actual = example.result("fleet_usage_totals")
    assert actual == [
        (january_timestamp(1), 5, 2, 503, 4, 1),
        (january_timestamp(2), 1, 0, 0, 0, 0),
    ]


def test_top_importers_by_month(example):
    usage_by_meter = {meter: 5 for meter in range(1, 12)} | {
        12: 45,
        13: 0,
        14: None,
        15: -3,
    }
    example.readings(
        "meter_id tm p1",
        *((meter, JAN, 0) for meter in usage_by_meter),
        *(
            (meter, january_timestamp(31, "23:59"), kwh)
            for meter, kwh in usage_by_meter.items()
        ),
        (1, FEB, 999),
    )
    tied_rows = [(JAN, meter + 1, meter, 5, 0.05) for meter in range(1, 10)]
    assert example.result("top_importers_by_month") == [
        (JAN, 1, 12, 45, 0.45),
        *tied_rows,
    ]


def test_year_over_year_months(example):
    example.readings(
        "tm p1 n2",
        *[("2023-01-01", 0, 0), ("2023-01-31 23:59", 7, 1)],
        *[
            (JAN, 20, None),
            (january_timestamp(9), 25, 9),
            (january_timestamp(9), 30, 9),
            (FEB, 40, 9),
        ],
    )
    assert example.result("year_over_year_months") == [
        (1, "2023-01-01", 7, 1, None, None),
        (1, JAN, 10, 0, 3, -1),
        (1, FEB, 0, 0, None, None),
    ]


def test_daily_gas_usage(example):
    example.readings(
        "tm gas",
        *[
            (january_timestamp(1, "08:00"), 2),
            (january_timestamp(1, "08:00"), 1),
            (january_timestamp(1, "20:00"), 5),
        ],
        (january_timestamp(1, "22:00"), None),
        *[
            (january_timestamp(6, "23:00"), 9),
            (january_timestamp(8, "08:00"), 9),
            (january_timestamp(8, "09:00"), 3),
        ],
    )
    actual = example.result("daily_gas_usage")
    assert actual == [
        (1, january_timestamp(1), 4, 4, 1),
        (1, january_timestamp(7), 0, 2, 2),
        (1, january_timestamp(8), -6, -3, 2),
    ]


def test_unusual_usage_days(example):
    daily_usage = [3, 3, 3, 3, 3, 3, None, 10, 9, 9.001, 1, 0.999, 501]
    example.readings(
        "tm p1",
        *((january_timestamp(day), 0) for day in range(1, 14)),
        *(
            (january_timestamp(day, "12:00"), kwh)
            for day, kwh in enumerate(daily_usage, start=1)
        ),
    )
    actual = example.result("unusual_usage_days")
    assert actual == [
        (1, january_timestamp(10), 9.001, 3, "high"),
        (1, january_timestamp(12), 0.999, 3, "low"),
    ]


def test_hourly_power_time_weighted(example):
    points = [
        ("10:15", 100),
        ("10:15", 900),
        ("10:30", None),
        ("10:45", 400),
        ("14:00", 7),
    ]
    example.readings(
        "tm pwr",
        *((january_timestamp(1, time_of_day), power) for time_of_day, power in points),
    )
    actual = example.result("hourly_power_time_weighted")
    assert actual == [
        (1, january_timestamp(1, "10:00"), 2700, 200),
        (1, january_timestamp(1, "11:00"), 2700, 400),
    ]


def test_power_chart_envelope(example):
    week_rows = [
        (january_timestamp(4), 9),
        (january_timestamp(4), 5),
        (january_timestamp(5), 1),
        (january_timestamp(6), 1),
        (january_timestamp(7), 9),
        (january_timestamp(8), None),
    ]
    example.readings("tm pwr", *week_rows, (january_timestamp(11), 3))
    assert example.result("power_chart_envelope") == [
        (
            1,
            january_timestamp(4),
            january_timestamp(4),
            5,
            january_timestamp(7),
            9,
            january_timestamp(5),
            1,
            january_timestamp(4),
            9,
        ),
        (1, january_timestamp(11), *(january_timestamp(11), 3) * 4),
    ]


def test_hourly_load_profile(example):
    points = [
        ("22:00", -10),
        ("22:00", 50),
        ("22:10", 0),
        ("22:20", 10),
        ("22:59", 100),
    ]
    points += [("22:30", None), ("23:00", 7)]
    example.readings(
        "tm pwr",
        *((january_timestamp(5, time_of_day), power) for time_of_day, power in points),
    )
    actual = example.result("hourly_load_profile")
    assert actual == [(1, False, 23, 4, 25, 5, 0.25), (1, True, 0, 1, 7, 7, 0)]


def test_monthly_peak_demand(example):
    points = [
        ("10:00", 10),
        ("10:00", 99),
        ("10:14", 30),
        ("10:15", 20),
        ("10:30", None),
    ]
    example.readings(
        "tm pwr",
        *((january_timestamp(1, time_of_day), power) for time_of_day, power in points),
        (FEB, -5),
    )
    actual = example.result("monthly_peak_demand")
    assert actual == [
        (1, JAN, 20, january_timestamp(1, "10:00"), 2),
        (1, FEB, -5, FEB, 1),
    ]


def test_reading_gaps(example):
    example.readings(
        "tm net",
        *[
            (january_timestamp(1), 1),
            (january_timestamp(1, "12:00"), 3),
            (january_timestamp(1, "12:00"), 2),
            (january_timestamp(1, "12:00"), None),
        ],
        *[
            (january_timestamp(2, "00:00:01"), 9),
            (january_timestamp(4), None),
            (None, 0),
        ],
    )
    assert example.result("reading_gaps") == [
        (1, january_timestamp(1, "12:00"), january_timestamp(2, "00:00:01"), 43_201, 7),
        (1, january_timestamp(2, "00:00:01"), january_timestamp(4), 172_799, None),
    ]


def test_counter_drops(example):
    series = [(1, 5), (2, 5), (3, 0), (3, 6), (4, None), (5, 5), (6, 1), (7, 4), (8, 3)]
    example.readings("tm gas", *((january_timestamp(day), gas) for day, gas in series))
    assert example.result("counter_drops") == [
        (1, "gas", january_timestamp(3), 0, january_timestamp(2), 5, True),
        (1, "gas", january_timestamp(6), 1, january_timestamp(5), 5, False),
        (1, "gas", january_timestamp(8), 3, january_timestamp(7), 4, False),
    ]


def test_late_arrival_profile(example):
    timestamps = [
        None,
        "2024-01-01 00:01",
        JAN,
        "2023-12-31 23:00",
        "2023-12-31",
        "2023-12-31",
    ]
    timestamps += ["2023-10-03", "2023-10-02 23:59", "2021-12-22", "2021-12-21 23:59"]
    example.readings("tm", *zip(timestamps))
    actual = dict(example.result("late_arrival_profile", "lateness row_count"))
    assert actual == dict(
        no_time=1, ahead=1, hour=2, day=2, quarter=1, policy=2, beyond=1
    )


def test_reading_quality_profile(example):
    net_readings = [
        (JAN, 2.002),
        (JAN, 2.003),
        (None, None),
        (january_timestamp(2), 1.997),
    ]
    example.readings(
        "tm net p1 p2 n1 n2", *((*row, 3, 1, 1, 1) for row in net_readings)
    )
    assert example.result("reading_quality_profile") == [(1, 4, 1, 1, 1, 2, 1)]


def test_summary_drift_audit(example):
    early, late = "2024-10-19 23:59", "2024-10-20"
    example.readings(
        "tm net loaded_at",
        *[("2022-10-27", 1, late), ("2022-10-27", 1, late), ("2024-11-05", 1, late)],
        *[("2022-10-28", 1, early), ("2022-10-28", None, late), (None, 1, late)],
        *[(january_timestamp(1), 1, early), (january_timestamp(1, "09:00"), 1, late)],
    )
    assert example.result("summary_drift_audit") == [
        (1, "2022-10-27", "missing", 2, False),
        (1, "2022-10-28", "changed", 1, True),
        (1, "2024-11-05", "missing", 1, False),
    ]


def test_replica_day_comparison(example):
    shared_rows = [
        (january_timestamp(1, "01:00"), None),
        (january_timestamp(1, "02:00"), 1),
        (january_timestamp(3), 1),
    ]
    example.readings(
        "tm net",
        *shared_rows,
        *shared_rows,
        (january_timestamp(1, "02:00"), 2),
        (january_timestamp(1, "23:59"), 1),
    )
    example.given(
        "replica_readings", "tm net", *shared_rows, (january_timestamp(2), 1), (None, 1)
    )
    actual = example.result("replica_day_comparison")
    assert actual == [
        (1, january_timestamp(1), 1, 0, 1, 1),
        (1, january_timestamp(2), 0, 1, 0, 0),
    ]


def test_replica_missing_ranges(example):
    example.readings(
        "tm", *((january_timestamp(day),) for day in (1, 1, 9, 10, 11)), (None,)
    )
    example.given(
        "replica_readings",
        "tm",
        (january_timestamp(5),),
        (january_timestamp(10),),
        (january_timestamp(20),),
    )
    actual = example.result("replica_missing_ranges")
    assert actual == [
        (1, january_timestamp(1), january_timestamp(9), 2, False),
        (1, january_timestamp(11), january_timestamp(11), 1, True),
    ]


def test_replica_value_conflicts(example):
    example.readings("tm wtr wts loaded_at", (JAN, 7, 0, JAN), (JAN, 1, 2**63 - 1, FEB))
    example.given("replica_readings", "tm wtr", (JAN, 2))
    actual = example.result("replica_value_conflicts")
    assert actual == [(1, JAN, "wtr", 1, 2), (1, JAN, "wts", 2.0**63, None)]


def test_replication_status(example):
    example.given(
        "record_changes",
        "change_seq node_name origin op id payload",
        *[
            (1, "a", None, "U", 1, "x"),
            (2, "a", None, "U", 1, "y"),
            (2, "a", None, "U", 1, "y"),
        ],
        *[
            (3, "b", "a", "U", 1, "x"),
            (4, "b", None, "D", 1, None),
            (5, "a", "b", "D", 1, None),
        ],
    )
    actual = example.result("replication_status")
    assert actual == [("a", JAN, 2, 1, 1, JAN), ("b", JAN, 1, 1, 0, None)]


def test_replication_apply_conflicts(example):
    example.given("node_b_records", "id", (1,))
    change_log = [
        ("U", 2),
        ("U", 2),
        ("D", 1),
        ("D", 1),
        ("I", 1),
        ("I", 1),
        ("I", 1),
        ("i", 1),
    ]
    rows = [(seq, *change, None) for seq, change in enumerate(change_log, start=1)]
    example.given(
        "record_changes", "change_seq op id origin", *rows, rows[4], (0, "I", 2, "b")
    )
    assert example.result("replication_apply_conflicts") == [
        (1, 2, "update_missing", False),
        (2, 2, "update_missing", False),
        (4, 1, "delete_missing", False),
        (6, 1, "insert_exists", True),
        (7, 1, "insert_exists", False),
    ]


def test_record_version_history(example):
    example.given("node_a_records", "id payload", (1, "first"))
    change_log = [
        (5, "U", 1, None),
        (5, "U", 1, None),
        (7, "D", 1, None),
        (9, "I", 1, "again"),
    ]
    example.given(
        "record_changes", "change_seq op id payload", *change_log, (6, "D", 2, None)
    )
    assert example.result(
        "record_version_history", "id version payload from_seq to_seq"
    ) == [
        (1, 1, "first", None, 5),
        (1, 2, None, 5, 7),
        (1, 3, "again", 9, None),
    ]


def test_find_refresh_jobs_and_monthly_refresh_runs(example):
    example.given(
        "refresh_jobs",
        "job_id application_name proc_name hypertable_name",
        (1, None, "policy_refresh_continuous_aggregate", "monthly_energy_summary"),
        (2, "a monthly-energy summary", None, None),
        (3, "monthlyenergy_summary", "other", "monthly_energy_summary "),
        (4, "Monthly_energy_summary", None, "daily_energy_summary"),
    )
    assert example.result("find_refresh_jobs", "search_name job_id") == [
        *[("monthly", 1), ("monthly", 2), ("refresh_policy", 1)],
        *[("summary_table", 1), ("summary_table", 4)],
    ]
    example.given(
        "refresh_runs", "run_id job_id", (1, 1), (2, 1), (3, 2), (4, 3), (5, 9)
    )
    assert example.result("monthly_refresh_runs", "run_id succeeded") == [
        (1, None),
        (2, None),
    ]


def test_latest_job_errors(example):
    tied_runs = [(run_id, JAN, False) for run_id in range(10, 22)]
    other_runs = [(1, None, False), (2, FEB, False), (3, FEB, None), (4, FEB, True)]
    example.given(
        "refresh_runs", "run_id finish_time succeeded", *tied_runs, *other_runs
    )
    expected_run_ids = [1, 2, 21, 20, 19, 18, 17, 16, 15, 14]
    assert example.result("latest_job_errors", "place run_id") == list(
        enumerate(expected_run_ids, start=1)
    )


def test_refresh_job_health(example):
    schedules = [(1, 3600), (2, 3599), (3, None), (4, 9)]
    example.given("refresh_jobs", "job_id schedule_seconds", *schedules)
    finish_time = "2024-11-05 11:00"
    outcomes = [False, True, False, None, False]
    example.given(
        "refresh_runs",
        "run_id job_id start_time finish_time succeeded",
        *(
            (run_id, 1, JAN, finish_time, outcome)
            for run_id, outcome in enumerate(outcomes)
        ),
        *[
            (7, 1, None, None, False),
            (8, 2, JAN, finish_time, True),
            (9, 3, JAN, JAN, True),
        ],
    )
    assert example.result("refresh_job_health") == [
        (1, 6, 4, 2, finish_time, False),
        (2, 1, 0, 0, finish_time, True),
        (3, 1, 0, 0, JAN, False),
        (4, 0, 0, 0, None, True),
    ]

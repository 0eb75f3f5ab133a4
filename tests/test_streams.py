"""Streaming tests for redelivery, out-of-order data and mid-batch failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_sql
from tests.rows import create_df, readings, values
from tests.stops import run_with_injected_failures, stopping
from wattledger.plans.catalog import get_reference_sql
from wattledger.plans.common import NOW, create_working_copy
from wattledger.schema import CHANGES, KEYED_READINGS, POLLS, READINGS, RECORDS
from wattledger.sources.dataset import SCHEMAS, load
from wattledger.sources.landing import read_landing_stream, write_landing_files
from wattledger.sources.table import Table
from wattledger.streaming import panels
from wattledger.streaming.copies import (
    read_lag_findings,
    start_copy,
    start_lag_monitor,
    start_sync,
)
from wattledger.streaming.replication import (
    open_journal,
    read_active_records,
    replicate_between,
    subscribe,
)
from wattledger.streaming.summaries import start_closed_days

EARLY_ROWS_FILTER = "loaded_at < TIMESTAMP '2024-10-27 00:30:00Z'"


class StreamHarness:
    """Landing, target and checkpoint paths for a stream, with helpers to load edge-case data."""

    def __init__(self, spark, data_dir, folder):
        self.spark, self.data_dir = spark, data_dir
        self.landing = f"{folder}/landing"
        self.target = f"{folder}/target"
        self.checkpoint = f"{folder}/checkpoint"

    def load(self, table_name):
        return load(self.spark, self.data_dir, table_name)

    def split(self, table_name, predicate="xxhash64(*) > 0"):
        df = self.load(table_name).selectExpr("*", f"{predicate} AS goes_first")
        return [
            df.filter(condition).drop("goes_first")
            for condition in ("goes_first", "NOT goes_first")
        ]

    def stream(self, schema):
        return read_landing_stream(self.spark, self.landing, schema)

    def deliver(self, df, start_query):
        write_landing_files(df, self.landing)
        start_query().awaitTermination()

    def deliver_twice(self, first_df, second_df, start_query):
        """Process the first batch normally and the second with injected failures."""
        self.deliver(first_df, start_query)
        write_landing_files(second_df, self.landing)
        run_with_injected_failures(lambda: start_query().awaitTermination())

    def stored(self, suffix=""):
        return Table(self.spark, self.target + suffix).rows()

    def assert_equals_query(self, actual_df, query_name):
        expected = run_sql(self.data_dir, get_reference_sql(query_name))
        assert_tables_equal(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def rig(spark, folders, tmp_path):
    return StreamHarness(spark, folders["awkward"], tmp_path)


@pytest.fixture
def sixteen_buckets(monkeypatch):
    """Force replicated tables into 16 buckets to simulate a large table's layout."""
    monkeypatch.setattr("wattledger.sources.layout.BUCKET_BYTES", 1)
    monkeypatch.setattr("wattledger.sources.layout.MAX_BUCKETS", 16)


def test_copy_fails_on_new_column_and_resumes_after_schema_update(spark, rig):
    start_query = partial(start_copy, spark, rig.landing, rig.target, rig.checkpoint)
    rig.deliver(readings(spark, "pwr", (1,), (1,)).drop("id"), start_query)
    with pytest.raises(StreamingQueryException, match="no column id"):
        rig.deliver(readings(spark, "pwr id", (2, 7), (3, None)), start_query)
    Table(spark, rig.target).add_column("id", "bigint")
    Table(spark, rig.target).add_column("uid", "string", "concat('A', id)")
    run_with_injected_failures(lambda: start_query().awaitTermination())
    assert values(rig.stored(), "pwr uid") == [
        (1, None),
        (1, None),
        (2, "A7"),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("start", "table", "query"),
    [
        (panels.start_meter_state, "meter_readings", "live_meter_state_stream"),
        (panels.start_sliding_power, "meter_readings", "sliding_power_stream"),
        (panels.start_order_counts, "connection_orders", "hourly_order_counts_stream"),
    ],
)
def test_panels_handle_out_of_order_data(rig, start, table, query):
    rig.deliver_twice(
        *rig.split(table),
        lambda: start(rig.stream(SCHEMAS[table]), rig.target, rig.checkpoint),
    )
    df = rig.stored()
    rig.assert_equals_query(
        panels.flag_silent_meters(df, NOW) if "tm" in df.columns else df, query
    )


def test_every_timestamped_reading_is_closed_open_or_late(rig):
    rig.deliver_twice(
        *rig.split("meter_readings", EARLY_ROWS_FILTER),
        lambda: start_closed_days(rig.stream(READINGS), rig.target, rig.checkpoint),
    )
    rig.assert_equals_query(rig.stored(), "closed_days_stream")
    aggregated_count = (
        rig.stored().union(rig.stored("_open")).agg(F.sum("readings")).first()[0]
    )
    timestamped_count = rig.load("meter_readings").filter("tm IS NOT NULL").count()
    assert aggregated_count + rig.stored("_late").count() == timestamped_count


def test_late_data_does_not_update_published_day(spark, rig):
    def deliver_and_collect_days(*rows):
        rig.deliver(
            readings(spark, "tm loaded_at", *rows),
            lambda: start_closed_days(rig.stream(READINGS), rig.target, rig.checkpoint),
        )
        return values(rig.stored(), "day readings")

    assert deliver_and_collect_days(("2024-01-01 10:00", "2024-01-02 00:59:59")) == []
    assert deliver_and_collect_days((None, "2024-01-02 01:00")) == [("2024-01-01", 1)]
    assert deliver_and_collect_days() == [("2024-01-01", 1)]
    assert deliver_and_collect_days(("2024-01-01 11:00", "2024-01-01 11:00")) == [
        ("2024-01-01", 1)
    ]
    assert values(rig.stored("_late"), "tm") == [("2024-01-01 11:00",)]


def test_continuous_sync_keeps_ids_unique(rig):
    replica = create_working_copy(rig.load("replica_readings"), rig.target)
    version_before = replica.version
    first_df, second_df = rig.split("meter_readings", EARLY_ROWS_FILTER)
    rig.deliver_twice(
        first_df,
        second_df.union(first_df),
        lambda: start_sync(rig.stream(READINGS), replica.path, rig.checkpoint),
    )
    replica = replica.reopened()
    rig.assert_equals_query(
        replica.appended_since(version_before), "sync_missing_stream"
    )
    keys = values(replica.read(), "id uid")
    assert keys == [
        (row_id, f"A{row_id}") for row_id in sorted({row_id for row_id, _ in keys})
    ]


def watch_lag(rig):
    replica_stream = read_landing_stream(
        rig.spark, f"{rig.landing}_replica", KEYED_READINGS
    )
    primary_stream = rig.stream(READINGS)
    return start_lag_monitor(
        primary_stream, replica_stream, rig.target, rig.checkpoint, folder_grain="year"
    )


@pytest.mark.parametrize("fold_after", [1, 64], ids=["folded", "appended"])
def test_late_arrivals_update_and_retract_lag_findings(
    spark, rig, monkeypatch, fold_after
):
    monkeypatch.setattr("wattledger.streaming.copies.FOLD_AFTER", fold_after)
    for primary_df, replica_df in zip(
        rig.split("meter_readings"), rig.split("replica_readings")
    ):
        write_landing_files(primary_df, rig.landing)
        write_landing_files(replica_df, f"{rig.landing}_replica")
        run_with_injected_failures(lambda: watch_lag(rig).awaitTermination())
    rig.assert_equals_query(read_lag_findings(spark, rig.target), "replica_lag_stream")


def test_lag_monitor_writes_only_changed_findings(spark, rig):
    def deliver(primary_rows, replica_rows):
        write_landing_files(
            readings(spark, "tm loaded_at", *replica_rows), f"{rig.landing}_replica"
        )
        rig.deliver(
            readings(spark, "tm loaded_at", *primary_rows), partial(watch_lag, rig)
        )
        return values(read_lag_findings(spark, rig.target), "tm lag_seconds")

    day1, day2, day3 = (f"2024-01-0{day}" for day in (1, 2, 3))
    noon_rows = [(timestamp, "2024-02-01 12:00") for timestamp in (day1, day2, day3)]
    assert deliver(noon_rows, [(day3, "2024-02-01 14:00")]) == [
        (day1, None),
        (day2, None),
        (day3, 7200),
    ]
    version_before = Table(spark, rig.target).version
    assert deliver(noon_rows, [(day1, "2024-02-01 13:00")]) == [
        (day2, None),
        (day3, 7200),
    ]
    assert values(
        Table(spark, rig.target).appended_since(version_before), "tm withdrawn"
    ) == [(day1, True)]
    assert deliver([(day1, "2024-02-01 11:59")], noon_rows[2:]) == [
        (day1, 3660),
        (day2, None),
    ]


def test_small_batch_is_journaled_without_rewriting_replica(
    spark, rig, sixteen_buckets, monkeypatch
):
    monkeypatch.setattr("wattledger.streaming.replication.TIDY_EVERY", 2)
    publisher_df = create_df(
        spark, RECORDS, "id payload", *((n, f"copy {n}") for n in range(5000))
    )
    for offset in (0, 50):
        changes = ((offset + n, n, "new") for n in range(offset, offset + 100))
        rig.deliver(
            create_df(
                spark, CHANGES, "change_seq id payload", *changes, node_name="a", op="U"
            ),
            lambda: subscribe(
                publisher_df, rig.stream(CHANGES), "a", rig.target, rig.checkpoint
            ),
        )
        journal = open_journal(spark, rig.target)
        assert (journal.rows().count(), len(journal.version.folders)) == (
            offset + 100,
            1,
        )
    replica_version = Table(spark, rig.target).version
    assert (replica_version.number, len(replica_version.folders)) == (1, 16)
    assert (
        read_active_records(spark, rig.target).filter("payload = 'new'").count() == 150
    )


@pytest.mark.parametrize("tidy_every", [2, 16], ids=["folded", "journalled"])
@pytest.mark.usefixtures("sixteen_buckets")
def test_replication_handles_out_of_order_changes(spark, rig, monkeypatch, tidy_every):
    monkeypatch.setattr("wattledger.streaming.replication.TIDY_EVERY", tidy_every)
    monkeypatch.setattr("wattledger.streaming.replication.FOLD_SHARE", 0)
    publisher_df = rig.load("node_a_records")
    rig.deliver_twice(
        *rig.split("record_changes", "change_seq > 150000"),
        lambda: subscribe(
            publisher_df, rig.stream(CHANGES), "a", rig.target, rig.checkpoint
        ),
    )
    rig.assert_equals_query(
        read_active_records(spark, rig.target), "replicate_one_way_stream"
    )
    assert open_journal(spark, rig.target).rows().isEmpty() == (tidy_every == 2)


def test_initial_snapshot_can_be_disabled(spark, rig):
    publisher_df = create_df(spark, RECORDS, "id payload", (1, "copied"))
    rig.deliver(
        create_df(
            spark,
            CHANGES,
            "change_seq node_name op id payload",
            (1, "a", "U", 2, "changed"),
        ),
        lambda: subscribe(
            publisher_df, rig.stream(CHANGES), "a", rig.target, rig.checkpoint, False
        ),
    )
    assert values(read_active_records(spark, rig.target), "id payload") == [
        (2, "changed")
    ]


def test_bidirectional_replication_converges(spark, rig, sixteen_buckets):
    nodes = [
        (rig.load(f"node_{name}_records"), f"{rig.target}_{name}") for name in "ab"
    ]
    rig.deliver_twice(
        *rig.split("record_changes"),
        lambda: replicate_between(nodes, rig.stream(CHANGES), rig.checkpoint),
    )
    node_a_df, node_b_df = (
        read_active_records(spark, path).withColumn("node_name", F.lit(path[-1]))
        for _, path in nodes
    )
    rig.assert_equals_query(node_a_df.union(node_b_df), "replicate_two_way_stream")


@pytest.mark.parametrize(
    ("start", "table", "goes_first", "name"),
    [
        (start_closed_days, "meter_readings", EARLY_ROWS_FILTER, "closed_days_stream"),
        (
            panels.start_sliding_power,
            "meter_readings",
            EARLY_ROWS_FILTER,
            "sliding_power_stream",
        ),
    ],
)
def test_running_stream_processes_multiple_micro_batches(
    rig, start, table, goes_first, name
):
    first_df, second_df = rig.split(table, goes_first)
    write_landing_files(first_df, rig.landing)
    query = start(
        rig.stream(SCHEMAS[table]), rig.target, rig.checkpoint, every="0 seconds"
    )
    with stopping(query):
        query.processAllAvailable()
        write_landing_files(second_df.coalesce(1), rig.landing)
        query.processAllAvailable()
    rig.assert_equals_query(rig.stored(), name)

"""Tests for readings table maintenance: compaction, archiving, backfill, surrogate keys and export."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.rows import at, create_polls_df, readings, values
from tests.stops import run_with_injected_failures
from wattledger.functions.periods import GRAINS, LOCAL_ZONE, Calendar
from wattledger.jobs.readings import (
    MAX_BROADCAST_TIMES,
    KeyReport,
    add_surrogate_key,
    archive,
    backfill,
    compact,
    export_newest_first,
    insert_readings,
)
from wattledger.operators.compaction import (
    first_loaded,
    explode_duplicates,
    with_copy_counts,
)
from wattledger.operators.keys import validate_key
from wattledger.operators.summaries import summarize_readings
from wattledger.plans.common import create_working_copy
from wattledger.schema import READING_KEY
from wattledger.sources.dataset import load_readings
from wattledger.sources.layout import readings_layout
from wattledger.sources.ordered import read_in_order, write_in_order
from wattledger.sources.table import Table, create_or_replace_table


@pytest.mark.parametrize("broadcast_limit", [MAX_BROADCAST_TIMES, 0])
def test_compaction_recovers_from_failures_without_data_loss_or_duplicates(
    spark, folders, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("wattledger.jobs.readings.MAX_BROADCAST_TIMES", broadcast_limit)
    original_df = load_readings(spark, folders["awkward"])
    table, quarantine_table = create_working_copy(original_df, str(tmp_path)), Table(
        spark, f"{tmp_path}/aside"
    )
    run_with_injected_failures(
        lambda: compact(table.reopened(), quarantine_table.reopened())
    )
    table, quarantine_table = table.reopened(), quarantine_table.reopened()
    assert validate_key(table.read(), READING_KEY).first().is_valid
    quarantined_df = quarantine_table.rows().withColumn(
        "copies", F.expr("explode(sequence(1, copies))")
    )
    assert_tables_equal(table.rows().union(quarantined_df.drop("copies")), original_df)


@pytest.mark.parametrize("grain", GRAINS)
def test_compaction_skips_rows_before_cutoff_for_any_partition_grain(
    spark, tmp_path, grain
):
    df = readings(
        spark, "tm", *[("2024-03-10 11:00",), ("2024-03-10 12:00",), (None,)] * 2
    )
    table = create_or_replace_table(df, f"{tmp_path}/readings", readings_layout(grain))
    quarantine_table = Table(spark, f"{tmp_path}/aside")
    compact(table, quarantine_table, since=at("2024-03-10 12:00"))
    assert values(table.read(), "tm") == [("2024-03-10 11:00",)] * 2 + [
        ("2024-03-10 12:00",)
    ]
    assert values(quarantine_table.read(), "tm copies") == [
        (None, 2),
        ("2024-03-10 12:00", 1),
    ]


def test_compaction_with_concurrent_insert_succeeds_without_reusing_ids(
    spark, tmp_path, monkeypatch
):
    original_df = readings(spark, "tm id", ("2024-01-01", 1), ("2024-01-01", 14))
    table = create_working_copy(original_df, str(tmp_path))
    quarantine_table = Table(spark, f"{tmp_path}/aside")
    stale_writer = table.reopened()

    def insert_concurrently(df):
        insert_readings(table.reopened(), readings(spark, "tm", ("2024-01-02",)))
        return first_loaded(df)

    monkeypatch.setattr("wattledger.jobs.readings.first_loaded", insert_concurrently)
    compact(table, quarantine_table)
    insert_readings(stale_writer, readings(spark, "tm", ("2024-01-03",)))
    rows_with_counts = values(
        with_copy_counts(table.reopened().rows(), quarantine_table.rows()),
        "tm copies id",
    )
    assert [copies for _, copies, _ in rows_with_counts] == [2, 1, 1]
    assert (
        rows_with_counts[0][2] == 1
        and 14 < rows_with_counts[1][2] < rows_with_counts[2][2]
    )


def test_conflicting_compaction_fails_without_quarantining_rows(
    spark, tmp_path, monkeypatch
):
    table = create_working_copy(
        readings(spark, "tm", *[("2024-01-01",)] * 2), str(tmp_path)
    )
    quarantine_table = Table(spark, f"{tmp_path}/aside")

    def compact_concurrently(df):
        monkeypatch.undo()
        compact(table.reopened(), quarantine_table)
        return first_loaded(df)

    monkeypatch.setattr("wattledger.jobs.readings.first_loaded", compact_concurrently)
    with pytest.raises(FileExistsError):
        compact(table, quarantine_table)
    assert values(quarantine_table.reopened().rows(), "copies") == [(1,)]


def test_archive_preserves_summaries_and_is_idempotent(spark, folders, tmp_path):
    original_df = load_readings(spark, folders["awkward"])
    cutoff = at("2024-10-27")
    table = create_working_copy(original_df, str(tmp_path))
    archive_table = Table(spark, f"{tmp_path}/cold")
    run_with_injected_failures(
        lambda: archive(table.reopened(), archive_table.reopened(), cutoff)
    )
    retained_df = table.reopened().rows()
    archived_df = archive_table.reopened().rows()
    assert_tables_equal(retained_df.union(explode_duplicates(archived_df)), original_df)
    daily_calendar = Calendar("day", LOCAL_ZONE)
    assert_tables_equal(
        *(
            summarize_readings(df.filter("year(tm) > 1970"), daily_calendar)
            for df in (retained_df, original_df)
        )
    )
    archive(table.reopened(), archive_table.reopened(), cutoff)
    assert archive_table.reopened().rows().count() == archived_df.count() > 0


def test_backfill_uses_first_valid_value_and_fills_only_nulls(spark, tmp_path):
    timestamp = "1970-01-01 00:01"
    df = readings(
        spark,
        "tm wtr",
        (timestamp, None),
        (timestamp, None),
        (timestamp, 9),
        (None, None),
    )
    table = create_working_copy(df, str(tmp_path))
    # These poll responses are synthetic.
    polls_df = create_polls_df(
        spark,
        "seq http_status body",
        (1, 500, '[{"tm":60,"wtr":1}]'),
        (
            2,
            200,
            '[{"tm":60,"wtr":"2","ps0":3e9,"wts":9223372036854775806.5,"net":"bad"}]',
        ),
        (3, 200, '[{"tm":60,"wtr":3.0005,"wts":4}]'),
    )
    assert values(backfill(polls_df, table), "wtr filled") == [
        (3.001, 2),
        (3.001, 2),
        (9, 1),
    ]
    assert values(table.rows(), "wts ps0") == [(None, None), *[(2**63 - 1, None)] * 3]
    version = table.version
    assert backfill(polls_df, table).isEmpty() and table.version == version


def test_add_surrogate_key_assigns_ids_in_time_order_and_is_idempotent(spark, tmp_path):
    rows = [
        ("2024-01-01", 1),
        ("2024-01-04", None),
        ("2024-01-03", 5),
        ("2024-01-02", None),
    ]
    original_df = readings(spark, "tm id", *rows, (None, None), ("2024-01-09", 1))
    table = create_working_copy(original_df, str(tmp_path))
    assert add_surrogate_key(table) == KeyReport(numbered_after=5, repeated_ids=1)
    keyed_df = table.rows()
    assert values(keyed_df.filter("id > 5"), "id uid tm") == [
        (6, "A6", "2024-01-02"),
        (7, "A7", "2024-01-04"),
        (8, "A8", None),
    ]
    assert_tables_equal(keyed_df.drop("id", "uid"), original_df.drop("id"))
    version = table.version
    assert add_surrogate_key(table) == KeyReport(numbered_after=8, repeated_ids=1)
    assert table.version == version
    assert_tables_equal(table.rows(), keyed_df)


def test_add_surrogate_key_creates_missing_id_column(spark, tmp_path):
    df = readings(spark, "tm", ("2024-01-01",), ("2024-01-01",)).drop("id")
    table = create_working_copy(df, str(tmp_path))
    add_surrogate_key(table, prefix="B")
    assert values(table.read(), "id uid") == [(1, "B1"), (2, "B2")]


def test_export_is_globally_sorted_when_read_in_filename_order(
    spark, folders, tmp_path
):
    original_df = load_readings(spark, folders["awkward"])
    export_newest_first(original_df, f"{tmp_path}/export")
    files = sorted(tmp_path.glob("export/*.parquet"))
    exported = pa.concat_tables(pq.read_table(file) for file in files)
    sort_keys = [
        (timestamp is None, timestamp) for timestamp in exported["tm"].to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys, reverse=True)
    assert_tables_equal(exported, original_df)


def test_skewed_sort_key_is_split_across_files_with_consecutive_row_numbers(
    spark, tmp_path
):
    df = spark.range(8000, numPartitions=8).selectExpr("0 AS same")
    write_in_order(df, [F.col("same")], f"{tmp_path}/tied")
    assert (
        max(pq.read_metadata(f).num_rows for f in tmp_path.glob("tied/*.parquet"))
        <= 2000
    )
    row_numbers = values(read_in_order(spark, f"{tmp_path}/tied"), "place")
    assert row_numbers == [(row_number,) for row_number in range(1, 8001)]

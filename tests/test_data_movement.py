"""Tests that sync, compaction and inserts keep shuffle volume and write amplification low."""

import pytest

from tests.compare import assert_tables_equal
from tests.plans import count_shuffled_rows
from tests.rows import readings, values
from wattledger.jobs.readings import compact, insert_readings
from wattledger.operators import lookups
from wattledger.operators.compaction import first_loaded, surplus
from wattledger.plans.common import create_working_copy
from wattledger.schema import READINGS
from wattledger.sources.layout import Layout
from wattledger.sources.table import Table

NUM_ROWS = 20_000


@pytest.fixture
def history(spark):
    """Generate readings with unique timestamps for ten meters."""
    time_expr = "timestamp_seconds(1704067200 + 60 * id)"
    column_exprs = (
        "id",
        "id % 10 AS meter_id",
        f"{time_expr} AS tm",
        f"{time_expr} AS loaded_at",
    )
    return spark.range(NUM_ROWS).selectExpr(*column_exprs).to(READINGS)


@pytest.fixture
def large_files(monkeypatch):
    """Lower the small-file threshold so a file with thousands of readings counts as large."""
    monkeypatch.setattr(
        "wattledger.sources.table.SMALL_FILE_BYTES", 30_000, raising=False
    )


@pytest.mark.parametrize("max_blocks, most_matches", [(1_000, 2_400), (1, NUM_ROWS)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, max_blocks, most_matches
):
    df = spark.range(NUM_ROWS).selectExpr("id", "nullif(id div 2, 0) AS key")
    expected_df = df.filter("key IS NULL OR key % 10 = 0")
    bloom_filter = lookups.KeyBloomFilter(
        expected_df.select("key").distinct(), ["key"], max_blocks
    )
    matched_df = bloom_filter.matching(df)
    assert (
        expected_df.exceptAll(matched_df).isEmpty()
        and matched_df.count() <= most_matches
    )
    assert_tables_equal(matched_df.union(bloom_filter.others(df)), df)


@pytest.mark.usefixtures("large_files")
def test_compaction_shuffles_only_duplicates_and_small_files(
    spark, history, tmp_path, monkeypatch
):
    null_keys_df = readings(
        spark, "meter_id tm", (1, None), *[(None, "2024-01-01")] * 2
    )
    table = create_working_copy(
        history.union(history.filter("id < 50")).union(null_keys_df), str(tmp_path)
    )
    for day in range(1, 5):
        table.append(
            readings(spark, "tm", (f"2024-06-0{day}",), (f"2024-01-0{day} 00:01",))
        )
    original_df = table.rows()
    quarantine_table = Table(spark, f"{tmp_path}/aside")
    original_arrange = Layout.arrange
    shuffled_row_counts = []

    def arrange_spy(*args):
        shuffled_row_counts.append(count_shuffled_rows(original_arrange(*args)))
        return original_arrange(*args)

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    compact(table, quarantine_table)
    assert 0 < sum(shuffled_row_counts) < NUM_ROWS / 10
    assert len(table.rows().inputFiles()) == 2
    assert_tables_equal(table.rows(), first_loaded(original_df))
    assert_tables_equal(
        quarantine_table.rows(), surplus(original_df, first_loaded(original_df))
    )


def test_insert_writes_once_when_another_writer_used_next_ids(spark, tmp_path):
    table = create_working_copy(
        readings(spark, "tm id", ("2024-01-01", 7)), str(tmp_path)
    )
    insert_readings(table.reopened(), readings(spark, "tm", ("2024-01-02",)))
    insert_readings(table, readings(spark, "tm", ("2024-01-03",)))
    assert len(list(tmp_path.glob("meter_readings/write=*"))) == 3
    first_id, second_id, third_id = (
        row_id for _, row_id in values(table.rows(), "tm id")
    )
    assert first_id == 7 < second_id < third_id

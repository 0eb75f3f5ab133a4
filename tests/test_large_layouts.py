"""Tests for write queries on large-table layouts: daily partitions and multiple buckets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from tests import awkward
from tests.compare import assert_tables_equal, run_sql
from tests.rows import at
from wattledger.plans.catalog import QUERIES, get_reference_sql

WRITE_QUERIES = """
    ingest_poll_files daily_summary_refresh monthly_summary_refresh stale_summary_rebuild
    daily_summary_stream daily_usage_report compact_readings add_surrogate_key archive_old_readings
    ingest_with_upkeep_stream sync_then_refresh merge_reading_copies sync_missing_stream
    replica_lag_stream replicate_one_way_stream replicate_two_way_stream
""".split()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with only a few weeks of readings to limit the partition count."""
    timestamp = pc.field("tm")
    date_ranges = [("2022-10-27", "2022-10-29"), ("2024-10-17", "2024-11-07")]
    is_old, is_recent = (
        (timestamp >= at(start)) & (timestamp < at(end)) for start, end in date_ranges
    )
    tables = {
        name: (
            table.filter(timestamp.is_null() | is_old | is_recent)
            if "tm" in table.column_names
            else table
        )
        for name, table in awkward.tables().items()
    }
    return awkward.write_tables(tables, tmp_path_factory.mktemp("weeks"))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr("wattledger.sources.layout.LEAST_BYTES", {"day": 0})
        patch.setattr("wattledger.sources.layout.BUCKET_BYTES", 200)
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in WRITE_QUERIES
        }


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_layout_does_not_change_query_result(results, data_dir, name):
    assert_tables_equal(
        results[name].result(), run_sql(data_dir, get_reference_sql(name))
    )

"""Tests for syncing and merging replicas in stored tables and databases."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_tables_equal
from tests.rows import at, create_df, readings, values
from wattledger.jobs.records import merge_records
from wattledger.operators.records import CONFLICT_POLICIES
from wattledger.plans import sql
from wattledger.plans.common import create_working_copy
from wattledger.plans.reconciliation import sync_missing_readings
from wattledger.schema import KEYED_READINGS, READING_KEY, VALUES
from wattledger.sources.database import (
    GREGORIAN_GAP_PREDICATE,
    DatabaseTable,
    embedded_database,
)
from wattledger.sources.dataset import load, load_readings
from wattledger.sources.table import Table, create_or_replace_table

ONE = "2024-01-01"
TWO = "2024-01-02"
THREE = "2024-01-03"


@pytest.fixture
def source(spark):
    rows = [(ONE, 1, 1), (TWO, 3, 2), (TWO, 2, 3), (THREE, 4, 4), (None, 5, 5)]
    return readings(spark, "tm net id", *rows)


@pytest.fixture
def target(spark, tmp_path):
    df = create_df(
        spark, KEYED_READINGS, "id uid meter_id tm net", (70, "A70", 1, ONE, 99)
    )
    return create_working_copy(df, f"{tmp_path}/target")


@pytest.mark.parametrize("policy", CONFLICT_POLICIES)
def test_merge_records_is_idempotent(spark, folders, tmp_path, policy):
    local_table = create_or_replace_table(
        load(spark, folders["awkward"], "node_a_records"), str(tmp_path)
    )
    remote_df = load(spark, folders["awkward"], "node_b_records")
    merge_records(local_table, remote_df, policy)
    first_merge_df = local_table.rows()
    merge_records(local_table, remote_df, policy)
    assert_tables_equal(local_table.rows(), first_merge_df)
    with pytest.raises(ValueError, match="policy must be"):
        merge_records(local_table, remote_df, "toss_a_coin")


@pytest.mark.parametrize("time_as_micros", [False, True])
def test_jdbc_read_returns_all_rows_in_balanced_partitions(
    spark, folders, time_as_micros
):
    df = load_readings(spark, folders["awkward"]).select(*READING_KEY, *VALUES)
    with embedded_database(spark) as url:
        table = DatabaseTable(
            spark, url, "readings", connections=4, time_as_micros=time_as_micros
        )
        if not time_as_micros:
            with pytest.raises(ValueError, match="1582"):
                table.append(df)
            df = df.filter(f"({GREGORIAN_GAP_PREDICATE}) IS NOT TRUE")
        table.append(df)
        assert_tables_equal(table.read(), df)
        partition_counts_df = (
            table.read()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(values(partition_counts_df, "count"))[0] < 0.35 * df.count()


def test_jdbc_append_generates_identity_keys_and_deduplicates_task_retries(
    spark, source, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table_name, mode, properties):
        for save_mode in (mode, "append"):
            original_jdbc(writer, url, table_name, save_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with embedded_database(spark) as url:
        table = DatabaseTable(spark, url, "keyed", connections=2)
        identity_ddl = '"id" BIGINT GENERATED ALWAYS AS IDENTITY'
        table.execute(
            f'CREATE TABLE keyed ({identity_ddl}, "meter_id" BIGINT, "tm" TIMESTAMP)'
        )
        table.append(source.select(*READING_KEY))
        assert values(table.read(), "tm") == values(source, "tm")
        assert values(table.read(), "id") == [(1,), (2,), (3,), (4,), (5,)]

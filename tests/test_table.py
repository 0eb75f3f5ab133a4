"""Tests for stored tables: write semantics, partition rewrites and atomicity on failure."""

from datetime import date
from importlib import import_module
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import at, collect_in_order, readings, values
from wattledger.jobs.updates import consolidate, upsert
from wattledger.schema import ORDERS, READINGS
from wattledger.sources.folders import scratch_folder, get_shared_folder
from wattledger.sources.layout import choose_partition_grain, readings_layout
from wattledger.sources.table import Batch, create_or_replace_table
from wattledger.workers import BATCH_BYTES, prepare_workers


@pytest.fixture
def table(spark, tmp_path):
    df = readings(spark, "tm pwr", ("2024-01-05", 1), ("2024-02-05", 2), (None, 3))
    return create_or_replace_table(
        df, str(tmp_path / "readings"), readings_layout("month")
    )


def collect_power_values(df) -> list[int]:
    return [power for (power,) in values(df, "pwr")]


def test_create_is_noop_for_existing_table(table):
    assert collect_power_values(table.create(ORDERS).read()) == [1, 2, 3]
    assert table.columns == READINGS.names


def test_append_matches_by_name_and_rejects_unknown_columns(spark, table):
    table.append(
        spark.sql(
            "SELECT 100 AS pwr, 123.45 AS net, timestamp_seconds(1234567890) AS tm"
        )
    )
    appended_df = table.read().filter("pwr = 100")
    assert values(appended_df, "tm net gas") == [("2009-02-13 23:31:30", 123.45, None)]
    with pytest.raises(ValueError, match="no column volts"):
        table.append(spark.sql("SELECT 230 AS volts"))


def test_batch_is_applied_once_per_writer(spark, table):
    for power, batch in enumerate(
        [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)], start=10
    ):
        table.append(readings(spark, "pwr", (power,)), Batch(*batch))
    assert collect_power_values(table.read()) == [1, 2, 3, 10, 12, 13]


def test_replace_partitions_clears_partition_without_new_rows(spark, table):
    table.replace_partitions(
        readings(spark, "tm pwr", (None, 9)), [date(2024, 1, 1), None]
    )
    assert collect_power_values(table.read()) == [2, 9]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    version_before = table.version
    updates_df = readings(
        spark, "tm pwr", ("2024-02-05", 20), ("2024-03-05", 30), (None, -1)
    )
    upsert(table, updates_df, ["meter_id", "tm"], keep="pwr > 0")
    assert collect_power_values(table.read()) == [1, 20, 30]
    (unchanged_folder,) = set(version_before.folders) & set(table.version.folders)
    assert unchanged_folder.endswith("tm_month=2024-01-01")
    assert table.appended_since(version_before) is None


def test_consolidate_preserves_rows_applied_batches_and_metadata(spark, table):
    table.append(
        readings(spark, "tm pwr", ("2024-02-06", 4)), Batch("a", 0), top=F.max("pwr")
    )
    version_before = table.version
    consolidate(table)
    assert collect_power_values(table.read()) == [1, 2, 3, 4]
    assert len(table.version.folders) == 3
    assert len(set(version_before.folders) & set(table.version.folders)) == 2
    assert table.has_applied(Batch("a", 0)) and table.version.notes == {"top": 4}


def test_files_are_ordered_by_day_then_meter_then_time(spark, tmp_path):
    sorted_rows = [
        (m, f"2024-01-0{d} 0{h}:00") for d in (1, 2) for m in (1, 2) for h in (1, 2)
    ]
    table = create_or_replace_table(
        readings(spark, "meter_id tm", *sorted_rows[::-1]),
        str(tmp_path),
        readings_layout(),
    )
    assert collect_in_order(table.read(), "meter_id tm") == sorted_rows


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "pwr", F.expr("if(pwr = 2, raise_error('stop'), 0)")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.stage(table.read())
    assert collect_power_values(table.reopened().read()) == [1, 2, 3]


def test_conflicting_writes_are_rejected(spark, table):
    stale_table = table.reopened()
    table.commit(removed=table.version.folders_of([None]), mark=1)
    for write in (
        lambda: stale_table.replace(stale_table.read()),
        lambda: stale_table.replace_partitions(
            stale_table.rows([]), [date(2024, 1, 1)]
        ),
        lambda: stale_table.commit(removed=stale_table.version.folders),
        lambda: stale_table.commit(mark=2),
    ):
        with pytest.raises(FileExistsError):
            write()
    assert collect_power_values(table.reopened().read()) == [1, 2]


def test_concurrent_appends_and_consolidation_all_commit(spark, table):
    table.append(readings(spark, "tm pwr", ("2024-02-06", 4)))
    consolidation_writer = table.reopened()
    append_writer = table.reopened()
    table.append(readings(spark, "tm pwr", ("2024-02-07", 5)), Batch("a", 0))
    consolidate(consolidation_writer)
    append_writer.append(readings(spark, "tm pwr", ("2024-02-08", 6)))
    final_table = table.reopened()
    assert collect_power_values(final_table.read()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ] and final_table.has_applied(Batch("a", 0))
    assert len(final_table.version.folders_of([date(2024, 2, 1)])) == 3


def test_time_range_read_prunes_partitions(table):
    (input_file,) = table.read(at("2024-02-10"), at("2024-02-11")).inputFiles()
    assert "tm_month=2024-02-01" in input_file


def test_add_column_is_metadata_only_and_idempotent(spark, table):
    folders = table.version.folders
    for _ in range(2):
        table.add_column("volts", "int")
        table.add_column("amps", "double", derived_as="pwr / nvl(volts, 2)")
    assert (table.version.number, table.version.folders) == (3, folders)
    table.append(spark.sql("SELECT 460 AS pwr, 230 AS volts"))
    assert values(table.read(), "volts amps") == [
        (None, 0.5),
        (None, 1),
        (None, 1.5),
        (230, 2),
    ]
    with pytest.raises(ValueError, match="different column volts"):
        table.add_column("volts", "string")
    with pytest.raises(PySparkException):
        table.add_column("ohms", "double", derived_as="no_such_column")


def test_earlier_versions_stay_readable_and_are_listed_for_retention(spark, table):
    previous_df = table.read()
    folders = table.version.folders
    table.replace(readings(spark, "pwr", (7,)))
    assert (collect_power_values(previous_df), collect_power_values(table.read())) == (
        [1, 2, 3],
        [7],
    )
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders(keep_versions=1) == [
        f"{table.path}/{f}" for f in folders
    ]


def test_create_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        create_or_replace_table(readings(spark, "pwr", (1,)), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_larger_tables_use_finer_partition_grain(spark):
    grains = [
        choose_partition_grain(spark.range(10**exponent)) for exponent in (6, 10, 13)
    ]
    assert grains == ["year", "month", "day"]


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark) as folder:
        path = Path(folder.removeprefix("file:"))
        assert path.is_dir()
    assert path.parent.is_dir() and not path.exists()


def test_shared_folder_must_be_configured_on_cluster():
    def create_fake_session(master: str, **settings: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            create_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:/w/"})
        )
        == "hdfs:/w"
    )
    assert Path(get_shared_folder(create_fake_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(create_fake_session("yarn"))


def test_prepare_workers_ships_package_and_limits_arrow_batch_size(spark):
    prepare_workers(spark)

    def get_package_path(_):
        return [pa.record_batch({"file": [import_module("wattledger").__file__]})]

    assert (
        spark.range(1)
        .mapInArrow(get_package_path, "file string")
        .first()
        .file.endswith("__init__.py")
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        BATCH_BYTES
    )
    assert any(name.endswith(".zip") for name in spark.sparkContext.listFiles)

"""Scalability tests for executed plans: data skew, scan counts, pruning and shuffles."""

import pytest

from tests.plans import assert_scalable_plan, iter_executed_plan_nodes
from tests.rows import at, readings, values
from tests.settings import settings
from wattledger.functions.periods import LOCAL_ZONE, Calendar
from wattledger.jobs import updates
from wattledger.operators import keys, lookups, records, reports
from wattledger.plans.catalog import QUERIES
from wattledger.schema import READING_KEY
from wattledger.sources.dataset import SCHEMAS, load, load_readings, get_parquet_path
from wattledger.sources.layout import readings_layout
from wattledger.sources.table import create_or_replace_table

NUM_ROWS = 150_000
NUM_TASKS = 32

# A third of the rows are duplicates of one row, a third share a hot key, the rest span 20 other keys.
_STEP_EXPR = "if(id % 3 = 0, 0, id div 3) AS step"
_KEY_EXPR = "if(id % 3 < 2, 1, 2 + id div 7500) AS key"
_TIME_EXPR = "timestamp_seconds(1727740800 + 120 * step)"
_READING_EXPRS = {
    "meter_id": "key",
    "tm": _TIME_EXPR,
    "loaded_at": _TIME_EXPR,
    "pwr": "step % 7",
    "id": "step",
}
_READING_EXPRS |= {name: "step" for name in ("net", "p1", "p2", "n1", "gas")} | {
    "n2": "step % 2"
}
SKEWED_TABLE_EXPRS = {
    "meter_readings": _READING_EXPRS,
    "replica_readings": _READING_EXPRS
    | {"tm": f"if(step % 4 = 1, NULL, {_TIME_EXPR})"},
    "meter_polls": {
        "meter_id": "key",
        "seq": "step",
        "polled_at": _TIME_EXPR,
        "http_status": "200",
        "body": """concat('[{"tm":', step, '}]')""",
    },
    "record_changes": {
        "id": "key",
        "change_seq": "(step * 100 + key) << 30",
        "op": "'U'",
    },
    "refresh_runs": {
        "run_id": "id",
        "job_id": "key",
        "start_time": "timestamp_seconds(60 * id)",
        "succeeded": "step % 2 = 0",
    },
}


@pytest.fixture(scope="module")
def skewed(spark, folders, tmp_path_factory):
    """Yield a directory of heavily skewed tables, with enough shuffle partitions to expose skew."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    base_df = spark.range(NUM_ROWS).selectExpr("id", _STEP_EXPR, _KEY_EXPR)
    for table_name, column_exprs in SKEWED_TABLE_EXPRS.items():
        select_exprs = (
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[table_name]
        )
        base_df.selectExpr(*select_exprs).write.parquet(
            get_parquet_path(data_dir, table_name)
        )
    for table_name in ("node_a_records", "refresh_jobs"):
        load(spark, folders["small"], table_name).write.parquet(
            get_parquet_path(data_dir, table_name)
        )

    spark_conf = {
        "spark.sql.shuffle.partitions": NUM_TASKS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, spark_conf):
        yield data_dir


def test_scalability_check_rejects_window_partitioned_by_meter(spark, skewed):
    lag_expr = "lag(p1) OVER (PARTITION BY meter_id ORDER BY tm)"
    with pytest.raises(AssertionError):
        assert_scalable_plan(load_readings(spark, skewed).selectExpr(lag_expr))


@pytest.mark.parametrize(
    "name",
    """
    ingest_dry_run poll_health_daily poll_cadence_daily payload_field_census daily_balance_local
    summary_drift_audit year_by_month duplicate_reading_ids replica_day_comparison
    replica_missing_ranges refresh_job_health reading_quality_profile reading_gaps counter_drops
    reset_aware_monthly_usage midnight_counter_estimates hourly_power_time_weighted
    hourly_load_profile monthly_peak_demand power_chart_envelope unusual_usage_days
    monthly_refresh_runs
    """.split(),
)
def test_hot_key_does_not_cause_task_skew(spark, skewed, name):
    assert_scalable_plan(QUERIES[name](spark, skewed))


def test_hot_record_does_not_cause_task_skew(spark, skewed):
    snapshot_df = load(spark, skewed, "node_a_records")
    changes_df = load(spark, skewed, "record_changes")
    assert_scalable_plan(records.build_version_history(snapshot_df, changes_df))
    assert_scalable_plan(records.clashes(snapshot_df, changes_df))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_standard_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 8 END AS key"
    df = spark.range(8_000).selectExpr("id", key_expr, "'own' AS count")
    lookup_df = (
        df.filter("key < 500")
        .groupBy("key")
        .count()
        .selectExpr("*", "2 * key AS value")
    )
    expected_df = df.join(lookup_df.drop("count"), "key", how)
    assert values(lookups.skew_aware_join(df, lookup_df, ["key"], how)) == values(
        expected_df
    )


@pytest.mark.parametrize("name", ["top_importers_by_month", "summary_drift_audit"])
def test_branching_plans_scan_source_table_once(spark, skewed, name):
    node_names = [
        node.nodeName()
        for node in iter_executed_plan_nodes(QUERIES[name](spark, skewed))
    ]
    assert sum(node_name.startswith("Scan") for node_name in node_names) == 1


def test_live_panel_prunes_partitions_and_columns(spark, skewed, tmp_path):
    table = create_or_replace_table(
        load_readings(spark, skewed), str(tmp_path), readings_layout("day")
    )
    calendar = Calendar("day", LOCAL_ZONE)
    meters_df = spark.range(3).toDF("meter_id")
    usage_df = reports.get_current_period_usage(
        table.read(), calendar, at("2024-11-05"), meters_df
    )
    (scan,) = [
        node
        for node in iter_executed_plan_nodes(usage_df)
        if node.nodeName().startswith("Scan")
    ]
    assert scan.metrics().apply("numPartitions").value() == 2
    assert "GreaterThanOrEqual(tm" in scan.metadata().apply("PushedFilters")
    assert "gas" not in scan.metadata().apply("ReadSchema")


def test_late_reading_lookup_pushes_down_time_filter_and_avoids_shuffle(
    spark, skewed, tmp_path, monkeypatch
):
    table = create_or_replace_table(
        load_readings(spark, skewed), str(tmp_path), readings_layout("year")
    )
    timestamps = [(f"2024-10-{day:02} 10:00",) for day in range(2, 32)]
    broadcast_result_df = updates.read_matching_rows(
        readings(spark, "tm", *timestamps), table, READING_KEY
    )
    nodes = list(iter_executed_plan_nodes(broadcast_result_df))
    (scan,) = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    assert "GreaterThanOrEqual(tm" in scan.metadata().apply("PushedFilters")
    assert "ShuffleQueryStage" not in [node.nodeName() for node in nodes]
    monkeypatch.setattr(updates, "MAX_BROADCAST_KEYS", 0)
    shuffle_result_df = updates.read_matching_rows(
        readings(spark, "tm", *timestamps), table, READING_KEY
    )
    assert (
        values(broadcast_result_df, "tm")
        == values(shuffle_result_df, "tm")
        == timestamps
    )

"""Syncing, merging and comparing the primary and replica readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.counters import delta
from wattledger.functions.periods import UTC_DAYS
from wattledger.jobs import sync
from wattledger.operators import copies
from wattledger.operators.inspection import labelled
from wattledger.plans import sql
from wattledger.plans.common import init_summary, create_working_copy
from wattledger.schema import (
    INGESTED_VALUES,
    KEYED_READINGS,
    READING_KEY,
    READINGS,
    VALUES,
)
from wattledger.session import run_in_parallel
from wattledger.sources.dataset import load_readings, load_replica
from wattledger.sources.folders import new_workspace_path
from wattledger.sources.landing import read_landing_stream
from wattledger.sources.layout import choose_partition_grain, readings_layout
from wattledger.sources.table import Table
from wattledger.streaming.copies import read_lag_findings, start_lag_monitor, start_sync
from wattledger.streaming.replay import replay


def sync_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync missing readings to the replica and return them with their replica-assigned ids."""
    target_dir = new_workspace_path(spark, "sync")
    replica = create_working_copy(load_replica(spark, data_dir), target_dir)
    sync.sync(spark, data_dir, target_dir, "meter_readings")
    appended = replica.reopened().appended_since(replica.version)
    return appended.selectExpr(*READING_KEY, *VALUES, "id", "uid")


SYNC_BOTH_WAYS_SQL = """
SELECT meter_id,
    count(tm) FILTER (in_primary = 0) AS added_to_primary,
    count(tm) FILTER (in_replica = 0) AS added_to_replica,
    sum(in_primary)::BIGINT + added_to_primary AS primary_rows,
    sum(in_replica)::BIGINT + added_to_replica AS replica_rows,
    count(tm) AS shared_times
FROM (
    SELECT meter_id, tm, sum(side) AS in_primary, sum(1 - side) AS in_replica
    FROM (SELECT meter_id, tm, 1 AS side FROM meter_readings
          UNION ALL SELECT meter_id, tm, 0 FROM replica_readings)
    GROUP BY ALL
)
GROUP BY meter_id
"""


def sync_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bidirectional sync and return each copy's added and total row counts per meter."""
    primary, replica = run_in_parallel(
        spark,
        lambda: create_working_copy(load_readings(spark, data_dir)),
        lambda: create_working_copy(load_replica(spark, data_dir)),
    )
    primary_version_before = primary.version
    replica_version_before = replica.version
    sync.sync_both_ways(primary, replica)
    dfs_by_metric = {
        "added_to_primary": primary.appended_since(primary_version_before),
        "added_to_replica": replica.appended_since(replica_version_before),
        "primary_rows": primary.read(),
        "replica_rows": replica.read(),
    }
    dfs_by_metric["shared_times"] = (
        dfs_by_metric["replica_rows"].select(*READING_KEY).dropna().distinct()
    )
    return (
        labelled(
            "part",
            ((metric, df.select("meter_id")) for metric, df in dfs_by_metric.items()),
        )
        .groupBy("meter_id")
        .agg(
            *(
                F.expr(f"count_if(part = '{metric}') AS {metric}")
                for metric in dfs_by_metric
            )
        )
    )


SYNC_THEN_REFRESH_SQL = f"""
WITH added AS {sql.missing("meter_readings", "replica_readings", "net")},
repaired AS (
    SELECT meter_id, tm, net FROM replica_readings UNION ALL SELECT meter_id, tm, net FROM added
)
SELECT meter_id, period::DATE AS day, rows_added,
    {sql.cast_energy("b.last_net::DECIMAL(28, 3) - b.first_net")} AS net_before,
    {sql.cast_energy("a.last_net::DECIMAL(28, 3) - a.first_net")} AS net_after
FROM (
    SELECT meter_id, {sql.period("day")} AS period, count(*) AS rows_added FROM added GROUP BY ALL
)
JOIN {sql.ends("day", source="repaired", order="tm, net")} a USING (meter_id, period)
LEFT JOIN {sql.ends("day", source="replica_readings", order="tm, net")} b USING (meter_id, period)
"""


def sync_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the replica and return the affected days with their net usage before and after."""
    replica = create_working_copy(load_replica(spark, data_dir))
    summary = init_summary(replica.read(), UTC_DAYS)
    summary.catch_up(replica)

    def read_net_usage(alias: str) -> DataFrame:
        day = UTC_DAYS.period_of("day").alias("day")
        return summary.read().select("meter_id", day, delta("net").alias(alias))

    version_before = replica.version
    net_before = read_net_usage("net_before")
    sync.sync_then_refresh(load_readings(spark, data_dir), replica, summary)
    return (
        replica.appended_since(version_before)
        .groupBy("meter_id", UTC_DAYS.period_of("tm").alias("day"))
        .agg(F.expr("count(*) AS rows_added"))
        .join(net_before, ["meter_id", "day"], "left")
        .join(read_net_usage("net_after"), ["meter_id", "day"], "left")
    )


MERGE_READING_COPIES_SQL = f"""
SELECT meter_id, tm, {sql.INGESTED}, loaded_at, side
FROM (SELECT *, 'primary' AS side FROM meter_readings
      UNION ALL BY NAME SELECT *, 'replica' AS side FROM replica_readings)
WHERE tm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meter_id, tm ORDER BY loaded_at DESC, side, {sql.ascending(sql.INGESTED)}
) = 1
"""


def merge_reading_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the primary and replica into one row per meter and timestamp (last write wins)."""
    primary = load_readings(spark, data_dir)
    layout = readings_layout(choose_partition_grain(primary))
    merged_table = Table(
        spark, f"{new_workspace_path(spark, 'merge')}/meter_readings", layout
    )
    sync.merge_copy(merged_table, primary, copies.PRIMARY)
    sync.merge_copy(merged_table, load_replica(spark, data_dir), copies.REPLICA)
    return merged_table.read().select(
        *READING_KEY, *INGESTED_VALUES, "loaded_at", "side"
    )


_VALUE_SETS_SQL = (
    f"meter_id, tm, list_sort(list(DISTINCT ({sql.INGESTED})::VARCHAR)) AS held"
)

REPLICA_DAY_COMPARISON_SQL = f"""
SELECT meter_id, {sql.period("day")}::DATE AS day,
    count(*) FILTER (r.held IS NULL) AS only_primary,
    count(*) FILTER (p.held IS NULL) AS only_replica,
    count(*) FILTER (p.held = r.held) AS matching,
    count(*) FILTER (p.held <> r.held) AS differing
FROM (SELECT {_VALUE_SETS_SQL} FROM meter_readings GROUP BY meter_id, tm) p
FULL JOIN (SELECT {_VALUE_SETS_SQL} FROM replica_readings GROUP BY meter_id, tm) r
    USING (meter_id, tm)
WHERE tm IS NOT NULL GROUP BY ALL HAVING matching < count(*)
"""


def replica_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the primary and replica differ in timestamps or values."""
    return copies.compare_days(
        load_readings(spark, data_dir), load_replica(spark, data_dir)
    )


_LAST_FIELDS_SQL = f"""(
    SELECT meter_id, tm, unnest({list(VALUES)}) AS field,
        unnest([{sql.ALL_VALUES}]::DECIMAL(22, 3)[]) AS amount
    FROM (FROM {{table}} QUALIFY row_number() OVER (
        PARTITION BY meter_id, tm ORDER BY loaded_at DESC, {sql.ascending(sql.ALL_VALUES)}
    ) = 1)
)"""

REPLICA_VALUE_CONFLICTS_SQL = f"""
SELECT meter_id, tm, field, p.amount AS primary_value, r.amount AS replica_value
FROM {_LAST_FIELDS_SQL.format(table="meter_readings")} p
JOIN {_LAST_FIELDS_SQL.format(table="replica_readings")} r USING (meter_id, tm, field)
WHERE p.amount IS DISTINCT FROM r.amount
"""


def replica_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched field values side by side for readings present in both copies."""
    return copies.value_conflicts(
        load_readings(spark, data_dir), load_replica(spark, data_dir)
    )


REPLICA_MISSING_RANGES_SQL = """
SELECT meter_id, min(tm) AS first_tm, max(tm) AS last_tm, count(*) AS missing_times,
    bool_or(is_newest) AS is_tail
FROM (
    SELECT *, count(held) OVER (PARTITION BY meter_id ORDER BY tm) AS held_so_far,
        tm = max(tm) OVER (PARTITION BY meter_id) AS is_newest
    FROM (SELECT DISTINCT meter_id, tm FROM meter_readings WHERE tm IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT meter_id, tm, true AS held FROM replica_readings)
        USING (meter_id, tm)
)
WHERE held IS NULL GROUP BY meter_id, held_so_far
"""


def replica_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readings missing from the replica into time ranges."""
    return copies.missing_ranges(
        load_readings(spark, data_dir), load_replica(spark, data_dir)
    )


SYNC_MISSING_STREAM_SQL = f"""
SELECT meter_id, tm, {sql.INGESTED}
FROM {sql.missing("meter_readings", "replica_readings", f"loaded_at, {sql.INGESTED}")}
"""


def sync_missing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming sync with a restart and return the rows appended to the replica."""
    replica = create_working_copy(load_replica(spark, data_dir))

    def start_query(landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return start_sync(
            read_landing_stream(spark, landing_dir, READINGS),
            replica.path,
            checkpoint_dir,
        )

    replay([load_readings(spark, data_dir)], "loaded_at", start_query)
    appended = replica.reopened().appended_since(replica.version)
    return appended.select(*READING_KEY, *INGESTED_VALUES)


REPLICA_LAG_STREAM_SQL = """
SELECT *, (epoch_us(replica_at) - epoch_us(primary_at)) // 1000000 AS lag_seconds
FROM (SELECT meter_id, tm, min(loaded_at) AS primary_at FROM meter_readings GROUP BY ALL)
LEFT JOIN (SELECT meter_id, tm, min(loaded_at) AS replica_at FROM replica_readings GROUP BY ALL)
    USING (meter_id, tm)
WHERE tm IS NOT NULL AND (replica_at IS NULL OR replica_at > primary_at + INTERVAL 1 HOUR)
"""


def replica_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both copies to find readings replicated over an hour late or not at all."""
    primary = load_readings(spark, data_dir)
    replica = load_replica(spark, data_dir)
    target_dir = new_workspace_path(spark, "replica-lag")

    def start_query(
        primary_landing_dir: str, replica_landing_dir: str, checkpoint_dir: str
    ) -> StreamingQuery:
        return start_lag_monitor(
            read_landing_stream(spark, primary_landing_dir, READINGS),
            read_landing_stream(spark, replica_landing_dir, KEYED_READINGS),
            target_dir,
            checkpoint_dir,
            folder_grain=choose_partition_grain(primary),
        )

    arrivals = [df.select(*READING_KEY, "loaded_at") for df in (primary, replica)]
    replay(arrivals, "loaded_at", start_query)
    return read_lag_findings(spark, target_dir)

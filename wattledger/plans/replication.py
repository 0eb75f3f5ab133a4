"""Replication of keyed records between two nodes, with conflict detection and resolution."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.records import merge_records
from wattledger.operators import records
from wattledger.operators.inspection import labelled
from wattledger.schema import CHANGES
from wattledger.session import run_in_parallel
from wattledger.sources.dataset import load
from wattledger.sources.folders import materialize, new_workspace_path
from wattledger.sources.landing import read_landing_stream
from wattledger.sources.layout import Layout
from wattledger.sources.table import create_or_replace_table
from wattledger.streaming.replay import replay
from wattledger.streaming.replication import (
    read_active_records,
    replicate_between,
    subscribe,
)

_LOGGED_SQL = "SELECT DISTINCT * FROM record_changes WHERE op IN ('I', 'U', 'D')"

REPLICATE_ONE_WAY_STREAM_SQL = f"""
WITH published AS ({_LOGGED_SQL} AND node_name = 'a' AND origin IS NULL)
SELECT id, payload, updated_at FROM node_a_records WHERE id NOT IN (SELECT id FROM published)
UNION ALL
SELECT id, payload, updated_at FROM published
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY id) AND op <> 'D'
"""


def replicate_one_way_stream(
    spark: SparkSession, data_dir: str, copy_first: bool = True
) -> DataFrame:
    """Replicate all of node a's changes to a subscriber and return the subscriber's table.

    If `copy_first` is set, the subscriber starts from a snapshot of node a.
    """
    publisher = load(spark, data_dir, "node_a_records")
    target_dir = new_workspace_path(spark, "subscriber")

    def start_query(landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
        changes = read_landing_stream(spark, landing_dir, CHANGES)
        return subscribe(
            publisher, changes, "a", target_dir, checkpoint_dir, copy_first
        )

    replay([load(spark, data_dir, "record_changes")], "updated_at", start_query)
    return read_active_records(spark, target_dir)


REPLICATE_TWO_WAY_STREAM_SQL = f"""
SELECT unnest(['a', 'b']) AS node_name, id, payload, updated_at FROM (
    FROM (
        SELECT *, 'I' AS op, 'a' AS node_name FROM node_a_records
        UNION ALL BY NAME SELECT *, 'I' AS op, 'b' AS node_name FROM node_b_records
        UNION ALL BY NAME {_LOGGED_SQL} AND origin IS NULL
    )
    QUALIFY op <> 'D' AND row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, change_seq DESC NULLS LAST, node_name
    ) = 1
)
"""


def replicate_two_way_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate snapshots and all changes in both directions and return both nodes' tables."""
    paths = {node: new_workspace_path(spark, f"node-{node}") for node in ("a", "b")}
    nodes = [
        (load(spark, data_dir, f"node_{node}_records"), paths[node]) for node in paths
    ]

    def start_query(landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return replicate_between(
            nodes, read_landing_stream(spark, landing_dir, CHANGES), checkpoint_dir
        )

    replay([load(spark, data_dir, "record_changes")], "change_seq", start_query)
    return labelled(
        "node_name", ((node, read_active_records(spark, paths[node])) for node in paths)
    )


REPLICATION_STATUS_SQL = f"""
WITH logged AS (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(origin, node_name), origin IS NULL, id, op, updated_at, payload
    ) AS nth
    FROM ({_LOGGED_SQL})
), writes AS (
    SELECT *, EXISTS (
        FROM logged twin
        WHERE twin.origin = own.node_name AND twin.id = own.id AND twin.op = own.op
            AND twin.updated_at = own.updated_at AND twin.nth = own.nth
            AND twin.payload IS NOT DISTINCT FROM own.payload
    ) AS has_twin
    FROM logged own WHERE origin IS NULL
)
SELECT node_name, timezone('UTC', updated_at)::DATE AS day, count(*) AS writes,
    count(*) FILTER (has_twin) AS replicated, count(*) FILTER (NOT has_twin) AS pending,
    min(updated_at) FILTER (NOT has_twin) AS pending_since
FROM writes GROUP BY ALL
"""


def replication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replicated and pending writes per originating node and day."""
    return records.replication_status(load(spark, data_dir, "record_changes"))


RECORD_CONFLICTS_SQL = """
SELECT id, a.updated_at AS updated_a, b.updated_at AS updated_b,
    a.payload <> b.payload AS payload_differs, payload_differs OR updated_a <> updated_b AS differs
FROM node_a_records a JOIN node_b_records b USING (id)
"""


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids written on both nodes and flag whether their values differ."""
    return records.find_conflicts(
        load(spark, data_dir, "node_a_records"), load(spark, data_dir, "node_b_records")
    )


RESOLVE_RECORD_CONFLICTS_SQL = """
SELECT policy, id, if(local_wins, a.payload, b.payload) AS payload,
    if(local_wins, a.updated_at, b.updated_at) AS updated_at,
    if(local_wins, 'local', 'remote') AS winner
FROM (
    SELECT *, b.id IS NULL OR a.id IS NOT NULL AND (
        policy = 'keep_local' OR policy = 'last_update_wins' AND a.updated_at >= b.updated_at
    ) AS local_wins
    FROM (
        SELECT id, a, b, unnest(['keep_local', 'apply_remote', 'last_update_wins']) AS policy
        FROM node_a_records a FULL JOIN node_b_records b USING (id)
    )
)
"""


def resolve_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of merging node b's records into node a under each conflict policy."""

    def merge_with_policy(policy: str) -> tuple[str, DataFrame]:
        local_table = create_or_replace_table(
            load(spark, data_dir, "node_a_records"), new_workspace_path(spark, policy)
        )
        merge_records(local_table, load(spark, data_dir, "node_b_records"), policy)
        return policy, local_table.rows()

    merge_tasks = (
        partial(merge_with_policy, policy) for policy in records.CONFLICT_POLICIES
    )
    return labelled("policy", run_in_parallel(spark, *merge_tasks))


REPLICATION_APPLY_CONFLICTS_SQL = f"""
WITH replayed AS (
    SELECT *, coalesce(
        lag(nullif(op, 'U') IGNORE NULLS) OVER (PARTITION BY id ORDER BY change_seq) = 'I',
        id IN (SELECT id FROM node_b_records)
    ) AS existed
    FROM ({_LOGGED_SQL} AND node_name = 'a' AND origin IS NULL)
)
SELECT change_seq, id,
    CASE op WHEN 'I' THEN 'insert_exists' WHEN 'U' THEN 'update_missing' ELSE 'delete_missing' END
        AS conflict,
    op = 'I' AND change_seq = min(change_seq) OVER (PARTITION BY op) AS halts
FROM replayed WHERE (op = 'I') = existed
"""


def replication_apply_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node a's changes that conflict on node b and flag the one that would halt replication."""
    published_changes = records.filter_local_writes(
        load(spark, data_dir, "record_changes"), "a"
    )
    conflicts = records.clashes(
        load(spark, data_dir, "node_b_records"), published_changes
    )
    return records.flag_halting_conflicts(materialize(conflicts, "clashes"))


RECORD_VERSION_HISTORY_SQL = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY change_seq NULLS FIRST) AS version,
    payload, updated_at, change_seq AS from_seq, to_seq
FROM (
    SELECT *, lead(change_seq) OVER (PARTITION BY id ORDER BY change_seq NULLS FIRST) AS to_seq
    FROM (SELECT *, 'I' AS op FROM node_a_records
          UNION ALL BY NAME {_LOGGED_SQL} AND node_name = 'a')
)
WHERE op <> 'D'
"""


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return node a's SCD Type 2 history, with validity ranges by change sequence."""
    change_log = records.filter_change_log(load(spark, data_dir, "record_changes"), "a")
    history = records.build_version_history(
        load(spark, data_dir, "node_a_records"), change_log
    )
    return create_or_replace_table(
        history, new_workspace_path(spark, "history"), Layout(order=("id", "version"))
    ).rows()

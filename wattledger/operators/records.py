"""Bidirectional replication of keyed records: conflicts, merge policies and the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.periods import UTC_DAYS
from wattledger.operators.groups import max_row_per_key
from wattledger.operators.series import Running, even_blocks, with_running

INSERT, UPDATE, DELETE = "I", "U", "D"
RECORD_COLUMNS = ("id", "payload", "updated_at")

# Sort expressions for each conflict policy; the row that sorts highest wins.
CONFLICT_POLICIES = {
    "keep_local": ("is_local",),
    "apply_remote": ("NOT is_local",),
    "last_update_wins": ("updated_at", "is_local"),
}


def find_conflicts(node_a: DataFrame, node_b: DataFrame) -> DataFrame:
    """Return the ids present on both nodes and flag whether their rows differ."""
    return (
        node_a.alias("a")
        .join(node_b.alias("b"), "id")
        .selectExpr(
            "id",
            "a.updated_at AS updated_a",
            "b.updated_at AS updated_b",
            "NOT a.payload <=> b.payload AS payload_differs",
        )
        .selectExpr("*", "payload_differs OR NOT updated_a <=> updated_b AS differs")
    )


def get_policy_ordering(policy: str) -> tuple[str, ...]:
    """Return the sort expressions for a conflict policy, or raise `ValueError` if it is unknown."""
    if policy not in CONFLICT_POLICIES:
        raise ValueError(
            f"policy must be one of {', '.join(CONFLICT_POLICIES)}, not {policy!r}"
        )
    return CONFLICT_POLICIES[policy]


def resolve_conflicts(
    local_df: DataFrame, remote_df: DataFrame, policy: str
) -> DataFrame:
    """Merge both nodes into one row per id, recording the source side in `winner`.

    Local rows produced by an earlier merge keep their existing `winner`.
    """
    previous_winner = "winner" if "winner" in local_df.columns else "NULL"
    candidates = local_df.selectExpr(
        *RECORD_COLUMNS,
        f"nvl({previous_winner}, 'local') AS winner",
        "true AS is_local",
    ).unionByName(
        remote_df.selectExpr(*RECORD_COLUMNS, "'remote' AS winner", "false AS is_local")
    )
    return max_row_per_key(candidates, ["id"], get_policy_ordering(policy)).drop(
        "is_local"
    )


def filter_change_log(changes: DataFrame, node: str | None = None) -> DataFrame:
    """Return the inserts, updates and deletes in the change log, optionally for a single node."""
    dml_changes = changes.filter(F.col("op").isin(INSERT, UPDATE, DELETE))
    return (
        dml_changes if node is None else dml_changes.filter(F.col("node_name") == node)
    )


def filter_local_writes(changes: DataFrame, node: str | None = None) -> DataFrame:
    """Return the changes a node publishes, excluding replicated ones to avoid replication loops."""
    return filter_change_log(changes, node).filter("origin IS NULL")


def snapshot_to_events(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to insert events that precede the log, with a null `change_seq`."""
    return snapshot.selectExpr("*", f"'{INSERT}' AS op", "bigint(NULL) AS change_seq")


def clashes(subscriber: DataFrame, changes: DataFrame) -> DataFrame:
    """Find the changes that would conflict with the subscriber's rows if replayed in order.

    An insert conflicts if its id already exists; an update or delete conflicts if it does not.
    """
    events = _union_snapshot_and_changes(
        subscriber, changes, ("id", "op", "change_seq")
    )
    insert_or_delete = F.expr(f"if(op = '{UPDATE}', NULL, struct(change_seq, op))")
    conflict_type = f"""CASE op
        WHEN '{INSERT}' THEN 'insert_exists'
        WHEN '{UPDATE}' THEN 'update_missing'
        ELSE 'delete_missing'
    END"""
    block = even_blocks(changes, "change_seq")
    return (
        with_running(
            events, ["id"], "change_seq", block, last=Running(F.max, insert_or_delete)
        )
        .filter(
            f"change_seq IS NOT NULL AND (op = '{INSERT}') = (last.op <=> '{INSERT}')"
        )
        .selectExpr("change_seq", "id", f"{conflict_type} AS conflict")
    )


def flag_halting_conflicts(conflicts: DataFrame) -> DataFrame:
    """Add `halts` to `clashes`: replication skips missing rows, but stops at a duplicate insert."""
    first_duplicate_seq = (
        conflicts.filter("conflict = 'insert_exists'").agg(F.min("change_seq")).scalar()
    )
    return conflicts.withColumn(
        "halts", F.col("change_seq").eqNullSafe(first_duplicate_seq)
    )


def build_version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each record's SCD Type 2 history, with versions valid from `from_seq` to `to_seq`."""
    versioned_events = with_running(
        _union_snapshot_and_changes(
            snapshot, changes, (*RECORD_COLUMNS, "op", "change_seq")
        ),
        ["id"],
        "change_seq",
        even_blocks(changes, "change_seq"),
        earlier=Running(F.sum, F.expr(f"if(op = '{DELETE}', 0, 1)")),
        to_seq=Running(F.min, F.col("change_seq"), after=True),
    )
    return versioned_events.filter(F.col("op") != DELETE).selectExpr(
        "id",
        "nvl(earlier, 0) + 1 AS version",
        "payload",
        "updated_at",
        "change_seq AS from_seq",
        "to_seq",
    )


def replication_status(changes: DataFrame) -> DataFrame:
    """Count the writes per node and UTC day that have been replicated to another node's log.

    Writes match their replicated copies on id, operation, timestamp and payload. Each copy matches
    only one write, even if several writes are identical. Duplicate deliveries are counted once.
    """
    write_key = ["node_name", "id", "op", "updated_at", "payload"]
    return (
        filter_change_log(changes)
        .withColumn("node_name", F.coalesce("origin", "node_name"))
        .selectExpr(*write_key, "change_seq", "origin IS NULL AS is_local")
        .distinct()
        .groupBy(*write_key)
        .agg(
            F.expr("count_if(is_local) AS written"),
            F.expr("count_if(NOT is_local) AS twins"),
        )
        .filter("written > 0")
        .groupBy("node_name", UTC_DAYS.period_of("updated_at").alias("day"))
        .agg(
            F.expr("sum(written) AS writes"),
            F.expr("sum(least(written, twins)) AS replicated"),
            F.expr("sum(greatest(written - twins, 0)) AS pending"),
            F.expr("min(if(written > twins, updated_at, NULL)) AS pending_since"),
        )
    )


def _union_snapshot_and_changes(
    snapshot: DataFrame, changes: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Union the snapshot's insert events with the change log, deduplicating redelivered changes."""
    return (
        snapshot_to_events(snapshot)
        .select(*columns)
        .union(changes.select(*columns).distinct())
    )

"""Merge one node's records into another node's stored table."""

from pyspark.sql import DataFrame

from wattledger.operators.records import resolve_conflicts
from wattledger.sources.table import Table


def merge_records(local_table: Table, remote_df: DataFrame, policy: str) -> None:
    """Merge remote rows using the 'keep_local', 'apply_remote' or 'last_update_wins' policy.

    Adds a `winner` column to the table. The merge is idempotent.
    """
    local_table.replace(resolve_conflicts(local_table.read(), remote_df, policy))

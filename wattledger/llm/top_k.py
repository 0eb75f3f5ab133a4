"""Exact top-k inner product search, using one ball tree per candidate shard.

Candidates are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each query searches one shard first, then a growing number of the others over a few rounds. Its
k-th best match so far is the threshold for the next round. The threshold prunes the trees and
limits a query's new matches to a small multiple of k per round instead of k per shard.

Each task processes one shard and one block of queries, both of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.ball_trees import HIGHEST, LOWEST, TopKSearch, build_tree
from wattledger.llm.batches import to_padded_matrix
from wattledger.llm.columns import is_finite
from wattledger.operators.groups import top_rows
from wattledger.sources.folders import materialize, materialized
from wattledger.workers import prepare_workers

MIN_SHARDS = 8
# Factor by which the total number of shards searched per query grows each round.
ROUND_GROWTH_FACTOR = 16

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    rows_per_task: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, candidate id, `score`.

    Each component x is quantised to floor(scale * x) and the score is the integer inner product, so
    the result is independent of summation order. Scores saturate at the limits of a long. Ties go
    to the smaller id, and a query never matches its own id. A query returns all candidates if there
    are fewer than `k`, and no rows if there are none. Lower `rows_per_task` for very long vectors.

    Rows are dropped if the integer id or the vector is null, or if the vector has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    prepare_workers(queries.sparkSession)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, scale)

    with (
        materialized(
            _deduplicate_vectors(queries, id_column, vector_column)
        ) as unique_queries,
        materialized(
            _deduplicate_vectors(candidates, id_column, vector_column)
        ) as unique_candidates,
    ):
        num_shards = max(
            math.ceil(unique_candidates.count() / rows_per_task), MIN_SHARDS
        )
        queries_per_shard = unique_queries.count() / num_shards
        hash_shard = F.pmod(F.xxhash64("id"), num_shards)
        top_k = unique_queries.selectExpr(
            "id AS query_id", "id", "0L AS score", "0 AS place"
        ).limit(0)
        shards_searched = 0
        while shards_searched < num_shards:
            round_size = (
                min(max(shards_searched * ROUND_GROWTH_FACTOR, 1), num_shards)
                - shards_searched
            )
            num_blocks = max(
                math.ceil(queries_per_shard * round_size / rows_per_task), 1
            )
            thresholds = top_k.filter(f"place = {k}").selectExpr(
                "query_id AS id", "score AS floor_score", "id AS floor_id"
            )
            shard_offsets = F.sequence(
                F.lit(shards_searched), F.lit(shards_searched + round_size - 1)
            )
            routed_queries = (
                unique_queries.join(thresholds, "id", "left")
                .withColumn("step", F.explode(shard_offsets))
                .withColumn("shard", (hash_shard + F.col("step")) % num_shards)
                .withColumn("block", F.pmod(F.xxhash64("id", "step"), num_blocks))
            )
            replicated_candidates = unique_candidates.withColumn(
                "shard", hash_shard
            ).withColumn("block", F.expr(f"explode(sequence(0L, {num_blocks - 1}L))"))
            cogrouped = routed_queries.groupBy("shard", "block").cogroup(
                replicated_candidates.groupBy("shard", "block")
            )
            new_matches = cogrouped.applyInArrow(
                search, "query_id long, id long, score long"
            )
            order = [F.desc("score"), F.asc("id")]
            top_k = top_rows(
                top_k.drop("place").union(new_matches), ["query_id"], order, k
            )
            top_k, shards_searched = (
                materialize(top_k, "top-matches"),
                shards_searched + round_size,
            )
    rank = F.col("place").alias("rank")
    match_id = F.col("id").alias(id_column)
    return top_k.select("query_id", rank, match_id, "score")


def _deduplicate_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(F.col("id").isNotNull() & is_finite("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


@np.errstate(over="ignore", invalid="ignore")
def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: float) -> pa.Table:
    """Search one shard for a block of queries, returning matches that beat their thresholds."""
    if not (len(block) and len(shard)):
        return _MATCH_SCHEMA.empty_table()
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    query_vectors, candidate_vectors = (
        np.nan_to_num(np.floor(scale * to_padded_matrix(table["vector"], num_dims)))
        for table in (block, shard)
    )
    threshold_scores = block["floor_score"].fill_null(LOWEST).to_numpy()
    threshold_ids = block["floor_id"].fill_null(HIGHEST).to_numpy()
    search = TopKSearch(
        block["id"].to_numpy(),
        query_vectors,
        threshold_scores,
        threshold_ids,
        min(k, len(shard)),
    )
    search.explore(build_tree(shard["id"].to_numpy(), candidate_vectors))
    query_indices, _ = np.nonzero(search.found)
    columns = [
        search.query_ids[query_indices],
        search.ids[search.found],
        search.scores[search.found],
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)

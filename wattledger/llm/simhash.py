"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first, so any number of exact copies costs a single entry. The top
levels of a tree, built from a small sample, partition the fingerprints into shards that overlap at
their boundaries. Each shard builds its subtree in a separate task, finds all matching pairs and
emits only their spanning forest.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattledger.llm.columns import temp_column_name
from wattledger.llm.components import connected_components, merge_components
from wattledger.llm.vantage_trees import build_tree, find_close_pairs, assign_to_leaves
from wattledger.operators.lookups import skew_aware_join
from wattledger.session import get_shuffle_partitions
from wattledger.sources.folders import materialize, materialized
from wattledger.workers import prepare_workers

SEED = 42
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2**11, 2**21
SAMPLES_PER_SHARD = 48

_SHINGLES_PER_STEP = 2**15
_PAIRS_PER_MERGE = 2**20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(words) - shingle_size + 1))


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `fingerprint` (as a signed long) and `component_id`.

    All fingerprint pairs within Hamming distance `max_distance` are connected; the search is exact.
    `component_id` is the smallest id in the row's connected component. Texts are never truncated;
    null and empty texts have fingerprint 0 and are matched normally. Duplicate rows get the same
    result, and different texts that share an id may be connected through it. Rows with a null id
    are not matched and have a null component. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "a shingle needs a word, and the distance must lie between 0 and 64"
        )
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    fingerprint_expr = compute_fingerprints(F.col(text_column).cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = documents.select(
        F.col(id_column).cast("long").alias("id"), fingerprint_expr
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    aggregations = F.min("id").alias("node"), F.count("*").alias("count")
    with materialized(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    ) as unique_fingerprints:
        nodes = unique_fingerprints.select("fingerprint", "node").dropna()
        components = connected_components(_build_edges(nodes, max_distance))
        groups = materialize(
            unique_fingerprints.join(components, "node", "left"), "fingerprint-groups"
        )
    return skew_aware_join(fingerprints, groups, ["fingerprint"], "left").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.expr("nvl2(id, coalesce(component, node), NULL) AS component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `simhash_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id have no group and are kept.
    """
    groups = simhash_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    temp_key = temp_column_name()
    duplicate_ids = (
        groups.filter(F.col(id_column) != F.col("component_id"))
        .select(id_column)
        .toDF(temp_key)
    )
    deduplicated = documents.join(
        duplicate_ids.hint("shuffle_hash"), F.col(id_column) == F.col(temp_key), "anti"
    )
    # dropDuplicates sorts all texts, so skip it when unique ids rule out duplicate rows.
    if (
        groups.groupBy(F.col(id_column).alias(temp_key))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return deduplicated
    return deduplicated.dropDuplicates([id_column, text_column])


def _build_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build an edge list with the same connected components as all pairs within `max_distance`."""
    spark = nodes.sparkSession
    rows_per_partition = nodes.count() // get_shuffle_partitions(spark)
    shard_size = min(max(rows_per_partition, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    sample = nodes.filter(
        F.pmod(F.xxhash64("fingerprint"), shard_size) < SAMPLES_PER_SHARD
    )
    partition_tree = build_tree(
        _get_unsigned_fingerprints(sample.select("fingerprint").toArrow()),
        max_distance,
        SAMPLES_PER_SHARD,
    )
    broadcast_tree = spark.sparkContext.broadcast(partition_tree)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, row_indices = zip(
                *assign_to_leaves(
                    broadcast_tree.value,
                    _get_unsigned_fingerprints(batch),
                    max_distance,
                )
            )
            shard_ids = np.repeat(shards, [len(indices) for indices in row_indices])
            yield batch.take(np.concatenate(row_indices)).append_column(
                "shard", pa.array(shard_ids)
            )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        return _spanning_forest(shard, max_distance)

    sharded_nodes = nodes.mapInArrow(
        assign_shards, "fingerprint long, node long, shard long"
    )
    return sharded_nodes.groupBy("shard").applyInArrow(
        build_shard_edges, "node long, root long"
    )


def _spanning_forest(shard: pa.Table, max_distance: int) -> pa.Table:
    """Map each non-root node in a shard to its root, the smallest node in its local component."""
    shard = shard.sort_by("node")
    labels = np.arange(len(shard))
    pair_buffer = []
    num_buffered = 0
    for pairs in find_close_pairs(_get_unsigned_fingerprints(shard), max_distance):
        pair_buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= _PAIRS_PER_MERGE:
            labels = merge_components(labels, *np.hstack(pair_buffer))
            pair_buffer = []
            num_buffered = 0
    if pair_buffer:
        labels = merge_components(labels, *np.hstack(pair_buffer))
    nodes = shard["node"].to_numpy()
    is_non_root = nodes[labels] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[labels][is_non_root]})


def _get_unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)

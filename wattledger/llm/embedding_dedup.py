"""Near-duplicate detection for embeddings using spherical-cap filters.

Each vector is list-decoded to the filters it passes. A self-join on the filter id generates
candidate pairs, which are verified by exact cosine similarity. Three reductions prevent groups of
duplicates from producing a quadratic number of pairs:

- Identical vectors are deduplicated and counted.
- Vectors that share a nearest filter and link to the same leader form a bundle of bounded size.
  Links within a bundle are counted locally.
- Bundles within half the threshold angle of a common centre form a clique of any size, in which
  all vectors are linked by the triangle inequality. Every other bundle is treated as its own
  clique. A clique enters the join once, with the filters of all its members, and two sufficiently
  close cliques are fully linked without comparing their members.

The join uses a short sketch instead of the vector, so its cost is independent of the dimension.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import to_padded_matrix, lengths_to_offsets
from wattledger.llm.cap_filters import (
    SKETCH_BITS,
    FilterPlan,
    l2_normalise,
    product_codes,
    sketches,
)
from wattledger.llm.columns import is_finite
from wattledger.llm.components import connected_components
from wattledger.operators.lookups import skew_aware_join
from wattledger.sources.folders import materialize, scratch_tables
from wattledger.workers import prepare_workers

MAX_BUNDLE = 1024

_SKETCH = [f"sketch_{word}" for word in range(SKETCH_BITS // 64)]
_OUTLINE = ["centre", "radius", "weight", *_SKETCH]
# Sketch Hamming distance may exceed the mean for a linked pair by this many standard deviations.
_SKETCH_SLACK = 5.5
# Upper bound on the rounding error in angles; borderline cases fall back to the exact check.
_ANGLE_SLACK = 1e-6


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, `n_links` and `component_id` (the smallest reachable id).

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. There
    are no false positives. Pairs exactly at the threshold are found with probability `recall`,
    closer pairs with higher probability, and identical vectors always.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links and is
    its own component. Vectors of different dimensions are never linked. A row with a null id has
    no links and a null component. Duplicate rows are preserved and linked to each other. Empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    prepare_workers(embeddings.sparkSession)
    ids = F.col(id_column).cast("long").alias("id")
    df = embeddings.select(ids, F.col(vector_column).alias("vector"))
    is_valid = F.expr("id IS NOT NULL AND exists(vector, x -> x != 0)") & is_finite(
        "vector"
    )
    # Hash invalid rows by id so that they do not all share one join key.
    digest = F.when(is_valid, _digest("vector", 0)).otherwise(_digest("id", 2))
    df = df.withColumn("digest", digest)
    distinct_df = (
        df.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector"))
        .toDF("digest", "node", "copies", "vector")
    )
    with scratch_tables(embeddings.sparkSession) as checkpoint:
        distinct_df = checkpoint(distinct_df)
        bundles = checkpoint(
            _build_bundles(
                distinct_df, FilterPlan(distinct_df.count(), threshold, recall)
            )
        )
        groups = materialize(
            _link_bundles(bundles, threshold, checkpoint), "vector-groups"
        )
    return skew_aware_join(df, groups, ["digest"], "left").select(
        F.col("id").alias(id_column),
        F.expr("nvl(n_links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
    )


def _digest(column: str, seed: int) -> Column:
    return F.expr(
        f"struct(xxhash64({seed}, {column}) high, xxhash64({seed + 1}, {column}) low)"
    )


def _build_bundles(distinct_df: DataFrame, plan: FilterPlan) -> DataFrame:
    """Return one row per `bundle`, keyed by its leader, the member with the smallest id."""

    @F.arrow_udf("long")
    def find_nearest_filter(vectors: pa.Array) -> pa.Array:
        nearest = np.zeros(len(vectors), np.int64)
        for dimension, mask in _group_by_dimension(vectors):
            unit_vectors = l2_normalise(_rescale_vectors(vectors.filter(mask)))
            nearest[mask] = product_codes(plan, dimension)[0].nearest(unit_vectors)
        return pa.array(nearest)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MAX_BUNDLE):
                chunk = batch.slice(start, MAX_BUNDLE)
                for _, mask in _group_by_dimension(chunk["vector"]):
                    yield _bundle_batch(chunk.filter(mask), plan)

    vector_type = distinct_df.schema["vector"].dataType.simpleString()
    schema = f"""
        bundle long, nearest long, centre array<double>, radius double, weight long,
        filters array<long>,
        members array<struct<
            digest: struct<high: long, low: long>, node: long, copies: long, links: long
        >>,
        content array<struct<node: long, copies: long, vector: {vector_type}>>,
        {", ".join(f"{word} long" for word in _SKETCH)}
    """
    # Rebalance to split skewed nearest-filter keys across several tasks.
    return (
        distinct_df.withColumn("nearest", find_nearest_filter("vector"))
        .hint("rebalance", "nearest")
        .sortWithinPartitions("nearest", "node")
        .mapInArrow(bundle_partition, schema)
    )


def _bundle_batch(batch: pa.RecordBatch, plan: FilterPlan) -> pa.RecordBatch:
    """Build bundles from vectors of the same dimension, pre-sorted by nearest filter and id."""
    vectors = _rescale_vectors(batch["vector"])
    copies = batch["copies"].to_numpy()
    unit_vectors = l2_normalise(vectors)
    assignments = _assign_leaders(
        unit_vectors, batch["nearest"].to_numpy(), plan.threshold
    )
    leaders, labels, sizes = np.unique(
        assignments, return_inverse=True, return_counts=True
    )
    order = np.argsort(labels, kind="stable")
    offsets = lengths_to_offsets(sizes)

    n_links = copies - 1
    for label in np.flatnonzero(sizes > 1):
        rows = order[offsets[label] : offsets[label + 1]]
        n_links[rows] = (
            _meets_cosine_threshold(vectors[rows], vectors[rows], plan.threshold)
            @ copies[rows]
            - 1
        )
    centres = l2_normalise(np.add.reduceat(unit_vectors[order], offsets[:-1]))
    angles = np.arccos(np.vecdot(unit_vectors, centres[labels]).clip(-1, 1))

    decoded = (
        code.decode(unit_vectors) for code in product_codes(plan, unit_vectors.shape[1])
    )
    matched_rows, filters = map(np.concatenate, zip(*decoded))
    entries = pa.table({"bundle": labels[matched_rows], "filter": filters})
    entries = entries.group_by("bundle", use_threads=False).aggregate(
        [("filter", "distinct")]
    )

    sorted_batch = batch.append_column("links", pa.array(n_links)).take(order)

    def collect_by_bundle(*fields: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            offsets, sorted_batch.select(fields).to_struct_array()
        )

    return pa.record_batch(
        {
            "bundle": batch["node"].take(leaders),
            "nearest": batch["nearest"].take(leaders),
            "centre": pa.array(list(centres)),
            "radius": np.maximum.reduceat(angles[order], offsets[:-1]),
            "weight": np.add.reduceat(copies[order], offsets[:-1]),
            "filters": entries.sort_by("bundle")["filter_distinct"].combine_chunks(),
            "members": collect_by_bundle("digest", "node", "copies", "links"),
            "content": collect_by_bundle("node", "copies", "vector"),
            **dict(zip(_SKETCH, sketches(centres).T)),
        }
    )


def _assign_leaders(
    unit_vectors: np.ndarray, nearest: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each row to its filter's first leader safely above the threshold, or to itself."""
    assignments = np.arange(len(unit_vectors))
    pending = np.arange(len(unit_vectors))
    while len(pending):
        _, first_indices, groups = np.unique(
            nearest[pending], return_index=True, return_inverse=True
        )
        candidates = pending[first_indices][groups]
        is_match = (
            np.vecdot(unit_vectors[pending], unit_vectors[candidates])
            > threshold + 1e-9
        )
        assignments[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match & (pending != candidates)]
    return assignments


def _link_bundles(
    bundles: DataFrame, threshold: float, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `n_links`, `component` and the row `count` for each distinct vector's `digest`."""
    max_angle = math.acos(threshold)
    cliques = checkpoint(_build_cliques(bundles, max_angle))
    assigned_df = _assign_cliques(bundles, cliques)
    pairs = checkpoint(_find_candidate_clique_pairs(assigned_df, max_angle))
    fully_linked = pairs.filter("wholly_linked")

    candidates = pairs.filter("NOT wholly_linked").select("a", "b")
    candidates = _expand_cliques(
        _expand_cliques(candidates, cliques, "a"), cliques, "b"
    )
    pair_contents = _join_pair_columns(candidates, bundles, "bundle", "content")
    schema = "a long, b long, node long, more long"
    verified = checkpoint(
        pair_contents.mapInArrow(partial(_verify_bundle_pairs, threshold), schema)
    )

    links = fully_linked.select("a", "b").union(verified.select("a", "b"))
    components = connected_components(links.union(cliques.select("bundle", "clique")))
    clique_link_counts = (
        fully_linked.selectExpr(
            "stack(2, a, b_weight, b, a_weight) AS (bundle, weight)"
        )
        .groupBy("bundle")
        .agg(F.sum("weight").alias("shared"))
    )
    node_link_counts = verified.groupBy("node").agg(F.sum("more").alias("more"))
    return (
        assigned_df.join(
            components.withColumnRenamed("node", "bundle"), "bundle", "left"
        )
        .join(_expand_cliques(clique_link_counts, cliques, "bundle"), "bundle", "left")
        .selectExpr(
            "coalesce(component, bundle) AS component",
            "weight - own_weight + nvl(shared, 0) AS shared",
            "inline(members)",
        )
        .join(node_link_counts, "node", "left")
        .selectExpr(
            "digest",
            "component",
            "links + shared + nvl(more, 0) AS n_links",
            "copies AS count",
        )
    )


def _build_cliques(bundles: DataFrame, max_angle: float) -> DataFrame:
    """Cluster compact bundles around an anchor, the highest-weight one per nearest filter.

    Each bundle gets the anchor's id as `clique` and a summary of the whole clique as `outline`.
    """
    max_radius = f"{max_angle / 2 - 2 * _ANGLE_SLACK}D"
    compact_df = bundles.filter(f"weight > 1 AND radius < {max_radius}").select(
        "bundle", "nearest", *_OUTLINE
    )
    anchor_expr = F.max(F.struct("weight", "bundle", "centre", *_SKETCH)).alias(
        "anchor"
    )
    anchors = compact_df.groupBy("nearest").agg(
        anchor_expr, F.count("*").alias("rivals")
    )
    members = (
        compact_df.join(anchors.filter("rivals > 1"), "nearest")
        .withColumn("reach", _angle("centre", "anchor.centre") + F.col("radius"))
        .filter(f"reach < {max_radius} OR bundle = anchor.bundle")
        .withColumn("clique", F.col("anchor.bundle"))
    )
    summary_expr = F.struct(
        (F.max("reach") + _ANGLE_SLACK).alias("radius"),
        F.sum("weight").alias("weight"),
        *(F.first(f"anchor.{name}").alias(name) for name in ("centre", *_SKETCH)),
    )
    summaries = members.groupBy("clique").agg(summary_expr.alias("outline"))
    return members.select("bundle", "clique").join(summaries, "clique")


def _assign_cliques(bundles: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add `clique` to every bundle and replace its summary columns with the clique's."""
    return bundles.join(cliques, "bundle", "left").select(
        "bundle",
        "filters",
        "members",
        F.col("weight").alias("own_weight"),
        F.coalesce("clique", "bundle").alias("clique"),
        *(F.coalesce(f"outline.{name}", name).alias(name) for name in _OUTLINE),
    )


def _expand_cliques(df: DataFrame, cliques: DataFrame, column: str) -> DataFrame:
    """Expand to one row per member bundle, replacing the clique id in `column` with its id."""
    expanded_df = df.join(
        cliques.selectExpr(f"clique AS {column}", "bundle AS part"), column, "left"
    )
    return expanded_df.withColumn(column, F.coalesce("part", column)).drop("part")


def _find_candidate_clique_pairs(bundles: DataFrame, max_angle: float) -> DataFrame:
    """Find clique pairs (`a`, `b`) that share a filter and are close enough to contain a link."""
    columns = ["clique", "radius", *_SKETCH, F.explode("filters").alias("filter")]
    entries = bundles.filter("weight = own_weight").select(columns)
    entries = entries.union(
        bundles.filter("weight > own_weight").select(columns).distinct()
    )
    flip_prob = f"least(({max_angle}D + a.radius + b.radius) / pi(), 1)"
    expected = f"{SKETCH_BITS} * {flip_prob}"
    max_distance = (
        f"{expected} + {_SKETCH_SLACK}D * sqrt({expected} * (1 - {flip_prob})) + 1"
    )
    hamming_distance = " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in _SKETCH)
    condition = f"a.filter = b.filter AND a.clique < b.clique AND {hamming_distance} <= {max_distance}"
    candidates = (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), F.expr(condition))
        .selectExpr("a.clique AS a", "b.clique AS b")
        .distinct()
    )
    anchors = bundles.filter("bundle = clique")
    return (
        _join_pair_columns(candidates, anchors, "clique", "centre", "radius", "weight")
        .filter("size(a_centre) = size(b_centre)")
        .withColumn("beyond", _angle("a_centre", "b_centre") - max_angle)
        .withColumn("spread", F.expr(f"a_radius + b_radius + {_ANGLE_SLACK}D"))
        .filter("beyond <= spread")
        .selectExpr(
            "a", "b", "a_weight", "b_weight", "beyond < -spread AS wholly_linked"
        )
    )


def _angle(left: str, right: str) -> Column:
    """Return the angle between two unit vectors of the same dimension."""
    cosine = f"reduce(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    return F.expr(f"acos(least(greatest({cosine}, -1), 1))")


def _join_pair_columns(
    pairs: DataFrame, lookup: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join `lookup` by `key` to both `a` and `b`, adding `a_<column>` and `b_<column>`."""
    for side in "ab":
        renamed = (f"{name} AS {side}_{name}" for name in columns)
        pairs = pairs.join(lookup.selectExpr(f"{key} AS {side}", *renamed), side)
    return pairs


def _verify_bundle_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each bundle pair, yield the members linked to the other bundle and their link counts."""
    for batch in filter(len, batches):
        results = []
        for a, b, *sides in zip(
            *batch.select(["a", "b", "a_content", "b_content"]).columns
        ):
            nodes, copies, vectors = zip(*(side.values.flatten() for side in sides))
            linked = _meets_cosine_threshold(*map(_rescale_vectors, vectors), threshold)
            n_links = np.concatenate(
                [linked @ copies[1].to_numpy(), copies[0].to_numpy() @ linked]
            )
            columns = np.broadcast_arrays(
                a.as_py(), b.as_py(), np.concatenate(nodes), n_links
            )
            results.append(np.stack(columns)[:, n_links > 0])
        yield pa.record_batch(list(np.hstack(results)), ["a", "b", "node", "more"])


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    norm_products = np.sqrt(np.outer(np.vecdot(left, left), np.vecdot(right, right)))
    return left @ right.T / norm_products >= threshold


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale vectors by a power of two to avoid overflow when squaring, without losing precision."""
    matrix = to_padded_matrix(vectors)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.list_value_length(vectors).to_numpy()
    return ((int(dimension), lengths == dimension) for dimension in np.unique(lengths))

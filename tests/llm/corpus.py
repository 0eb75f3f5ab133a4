"""Helpers for building small test corpora. All texts and languages are synthetic."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random
from threading import Timer

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi ta nu ra ki so".split(),
    "bb": "sch ber ung ent ach ver ich öl".split(),
    "cc": "да ни ко ра ст ов ли ме".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    id label score count language toxicity quality start length chunk ends number document first
    last removed_lines fingerprint node component_id token_ids ids secrets n_candidates path vector
    digest rank place shard block lane
""".split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words in the given language."""
    syllables = SYLLABLES[language]
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, extra string columns and `CONFLICTING_COLUMNS`."""
    fields = {"doc_id": pa.int64(), "text": pa.string()} | {
        name: pa.string() for name in extra_columns
    }
    return _create_df(spark, rows, fields)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `vec_id`, `embedding` and `CONFLICTING_COLUMNS`."""
    return _create_df(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def vocabulary(filename: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component using naive union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel all Spark jobs if the block times out, to catch quadratic-time behaviour."""
    timer = Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()


def _create_df(spark: SparkSession, rows: Iterable[tuple], fields: dict) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)

"""Shared classifier utilities: bounded training samples and the logistic function."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import sanitise_text


def sample_ids(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Sample up to `limit` distinct values as `id`. Sampling is hash-based and deterministic."""
    ids = df.select(F.col(id_column).alias("id")).dropna()
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**53)) / 2**53
    # Pre-filter so that the input to the final top-k stays close to the sample size.
    candidate_ids = ids.filter(sample_key * ids.count() < 2 * limit + 100).distinct()
    return candidate_ids.orderBy(sample_key, "id").limit(limit)


def build_labelled_examples(
    documents: DataFrame,
    positive_ids: DataFrame,
    negative_ids: DataFrame,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `id`, `label` and `text` for two `sample_ids` results, which are safe to broadcast.

    Rows are deduplicated by id and label, keeping the lexicographically smallest text.
    """
    labels = positive_ids.withColumn("label", F.lit(True)).union(
        negative_ids.withColumn("label", F.lit(False))
    )
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(labels), "id")
        .groupBy("id", "label")
        .agg(F.min(sanitise_text("text")).alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))

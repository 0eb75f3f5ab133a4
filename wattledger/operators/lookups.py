"""Lookup joins and filters for data with skewed join keys."""

from collections.abc import Sequence
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 100_000
MIN_HOT_ROWS = 1_000
MAX_FILTER_BLOCKS = 1_000_000

_KEYS_PER_BLOCK, _WORDS_PER_BLOCK = 16, 4


class KeyBloomFilter:
    """Blocked Bloom filter that pre-filters rows by key without shuffling them.

    The filter is broadcast and has at most `max_blocks` rows. Matching is null-safe, has no false
    negatives, and gives equal keys the same result. The false positive rate is under 1%, rising
    beyond 16 keys per block, so an exact check must follow.

    `keys_df` is scanned several times, once eagerly. Key types must match the filtered DataFrame's.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        key: Sequence[str],
        max_blocks: int = MAX_FILTER_BLOCKS,
    ):
        num_blocks = max(min(ceil(keys_df.count() / _KEYS_PER_BLOCK), max_blocks), 1)
        # Each word in a block uses six hash bits as a bit index; the rest select the block.
        key_hash = f"xxhash64({', '.join(key)})"
        block_index = (
            f"shiftrightunsigned({key_hash}, {6 * _WORDS_PER_BLOCK}) % {num_blocks}"
        )
        bit_masks = {
            f"_word{i}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_WORDS_PER_BLOCK)
        }
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
        )
        self._blocks = F.broadcast(
            keys_df.groupBy(F.expr(block_index).alias("_block")).agg(*word_aggs)
        )
        self._matches = F.expr(f"_block = {block_index} AND {all_bits_set}")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return df.join(self._blocks, self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that `matching` excludes."""
        return df.join(self._blocks, self._matches, "left_anti")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key with that key's row `count` in `df`.

    A hot key holds more than 1 / `MAX_HOT_KEYS` of the total count, so there are always fewer than
    `MAX_HOT_KEYS` of them. Hot keys use a broadcast join, and only the remaining rows are
    shuffled. The result is equivalent to a regular join, without the lookup's `count` column.

    Materialize both inputs: `lookup_df` is scanned several times (once eagerly), `df` up to twice.
    """
    total_count, max_count = lookup_df.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    skew_threshold = max(total_count // MAX_HOT_KEYS, MIN_HOT_ROWS)
    key = list(key)
    cold_keys_df = lookup_df.filter(F.col("count") <= skew_threshold).drop("count")
    if max_count <= skew_threshold:
        return df.join(cold_keys_df, key, how)
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col("count") > skew_threshold).drop("count")
    )
    return (
        df.join(hot_keys_df, key, "left_anti")
        .join(cold_keys_df, key, how)
        .unionByName(df.join(hot_keys_df, key))
    )

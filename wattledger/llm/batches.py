"""Arrow batch conversion helpers shared by operators running on executors."""

import struct
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class DictionaryEncodedWords(NamedTuple):
    """Words of a batch of texts. Text `n` is `distinct[indices[offsets[n] : offsets[n + 1]]]`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(word_lists.values), 0)
    prefix_counts = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))
    encoded = word_lists.values.filter(is_non_empty).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        prefix_counts[word_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int32, include_initial=True)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded to `width` or the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width or lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


class TokenCache:
    """Cache of packed token ids for the first `capacity` short strings requested.

    Frequent words appear early, so this performs nearly as well as eviction without the overhead.
    """

    LONGEST_KEPT = 32

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]]], capacity: int
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def packed(self, strings: list[str]) -> list[bytes]:
        """Return each string's token ids packed as little-endian unsigned 32-bit integers."""
        packed_ids = list(map(self._known.get, strings))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(miss_indices), 4096):
            batch_indices = miss_indices[start : start + 4096]
            batch = [strings[index] for index in batch_indices]
            for index, string, ids in zip(batch_indices, batch, self._encode(batch)):
                packed_ids[index] = struct.pack(f"<{len(ids)}I", *ids)
                if (
                    len(string) <= self.LONGEST_KEPT
                    and len(self._known) < self._capacity
                ):
                    self._known[string] = packed_ids[index]
        return packed_ids

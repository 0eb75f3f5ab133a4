"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. Words are lower-cased
and padded with spaces, and any character other than a letter or combining mark is a separator. The
out-of-place distance between a text and a language is the sum of their n-gram rank differences. An
n-gram missing from the language's profile incurs a penalty equal to the profile size.

Each n-gram is packed into one integer, with 21 bits per code point. Frequency ties are broken by
the smaller integer, so shorter n-grams rank before longer ones.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import sanitise_text, with_struct_fields
from wattledger.operators.groups import top_rows
from wattledger.workers import prepare_workers

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_BITS, _SPACE = 21, ord(" ")
_LAST_CHARACTER_MASK = (1 << _BITS) - 1
# Unicode has no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x40000
_BLOCK_CHARACTERS = 2**17


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles as parallel (n-gram, language, rank) arrays, sorted by n-gram."""

    names: list[str]
    size: int
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, `1 - distance / max_possible_distance`."""
        if not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]

        starts = np.searchsorted(self.grams, profile, "left")
        n_matches = np.searchsorted(self.grams, profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), n_matches)
        indices = (
            np.arange(len(doc_ranks))
            + (starts - n_matches.cumsum() + n_matches)[doc_ranks]
        )
        ngram_scores = self.size - np.abs(self.ranks[indices] - doc_ranks)
        scores = np.bincount(self.languages[indices], ngram_scores, len(self.names))
        return self.names[scores.argmax()], scores.max() / (len(profile) * self.size)


def train_profiles(
    documents: DataFrame,
    size: int = 400,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each language, counted over all of its texts.

    Rows with a null text or language are ignored, and duplicates are all counted. To bound the data
    collected and broadcast, raises `ValueError` if it exceeds `MAX_LANGUAGES` full profiles.
    """
    prepare_workers(documents.sparkSession)
    language = F.col(language_column).cast("string").alias("language")
    counts = (
        documents.select(language, sanitise_text(text_column).alias("text"))
        .dropna()
        .mapInArrow(_count_by_language, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_rows(counts, ["language"], [F.desc("count"), F.asc("gram")], size)
    entries = ranked.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    if entries.num_rows > MAX_LANGUAGES * size:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    names, languages = np.unique(entries["language"].to_numpy(), return_inverse=True)
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        list(names), size, entries["gram"].to_numpy(), languages, ranks
    )


def with_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add `language` and `language_score` (0 to 1), computed on the full text without truncation.

    Returns 'und' and 0 if the text is null or has no letters, or if there are no profiles. Ties go
    to the first language by name. Rows are scored independently, so identical texts get the same
    result. Empty input produces empty output.
    """
    prepare_workers(documents.sparkSession)
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)
    result_type = pa.struct({"language": pa.string(), "language_score": pa.float64()})

    @F.arrow_udf("language string, language_score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [profiles_bc.value.identify(text.as_py()) for text in texts], result_type
        )

    return with_struct_fields(documents, identify(sanitise_text(text_column)))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-grams in ascending order, and their counts.

    Only trigrams are sorted. Bigrams and unigrams are derived from their prefixes.
    """
    padded, blocks = f" {text}  ", []
    for start in range(0, len(padded) - 2, _BLOCK_CHARACTERS):
        block = padded[start : start + _BLOCK_CHARACTERS + 2].encode("utf-32-le")
        codes = _build_case_fold_table().take(np.frombuffer(block, "<u4"), mode="clip")
        windows = codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:]
        blocks.append(np.unique(windows, return_counts=True))
    trigrams, trigram_counts = _merge_counts(blocks) if len(blocks) > 1 else blocks[0]
    bigrams, bigram_counts = _sum_by_sorted_key(trigrams >> _BITS, trigram_counts)
    unigrams, unigram_counts = _sum_by_sorted_key(bigrams >> _BITS, bigram_counts)
    within_word = np.concatenate(
        [
            unigrams != _SPACE,
            bigrams != (_SPACE << _BITS | _SPACE),
            (trigrams >> _BITS & _LAST_CHARACTER_MASK) != _SPACE,
        ]
    )
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return (
        np.concatenate([unigrams, bigrams, trigrams])[within_word],
        counts[within_word],
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            names = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"language": names, "gram": ngrams, "count": counts})


def _merge_counts(
    blocks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*blocks))
    order = np.argsort(keys)
    return _sum_by_sorted_key(keys[order], counts[order])


def _sum_by_sorted_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    return sorted_keys[starts], np.add.reduceat(counts, starts)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and combining marks to lower case, and all other code points to a space."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ]
    )

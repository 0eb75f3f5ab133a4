"""Compression-based quality scoring with two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's margin is the difference between its
two compressed sizes divided by its length. Platt scaling, fitted on held-out labelled texts,
converts the margin to a probability. The compression ratio is a second feature because a near-zero
margin is ambiguous: neither very short nor repetitive texts benefit from a dictionary.

Texts are compressed in blocks. Otherwise, a long text would soon back-reference itself instead of
the dictionary, and only its beginning would affect the score.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import sanitise_text, with_struct_fields
from wattledger.llm.training import sample_ids, sigmoid, build_labelled_examples
from wattledger.sources.folders import materialized
from wattledger.workers import prepare_workers

BLOCK_BYTES, EXCERPT_BYTES = 512, 2048
DICTIONARY_BYTES = 16 * 1024
COMPRESSION_LEVEL = 1
# Every Nth labelled text is held out from dictionary training for calibration.
CALIBRATION_STRIDE = 3
# Word n-gram size, and the number of excerpts an n-gram must appear in to count as boilerplate.
PHRASE_WORDS, BOILERPLATE_EXCERPTS = 6, 3


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries of at most `DICTIONARY_BYTES`, and the log-odds weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0, 0, 0)

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return features per text: margin (positive favours good), compression ratio, and bias."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        lengths = np.maximum([len(text) for text in texts], 1)
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / lengths,
                good_sizes / lengths,
                np.ones(len(texts)),
            ]
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for empty texts."""
        is_non_empty = np.array([bool(text) for text in texts])
        return is_non_empty * sigmoid(self.evidence(texts) @ self.weights)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on the documents that `labels` marks as 1 (good) or 0 (bad).

    Samples at most `max_per_label` documents per class. Each either contributes a random excerpt to
    dictionary training or is scored in full for calibration. Rows with a null id, a null label or
    no text are ignored, and duplicate rows count once. If either class is missing, the model
    predicts the smoothed fraction of good documents.
    """
    prepare_workers(documents.sparkSession)
    labels_by_class = [
        labels.filter(F.col(label_column).cast("int") == label) for label in (1, 0)
    ]
    good_ids, bad_ids = (
        sample_ids(df, id_column, max_per_label) for df in labels_by_class
    )
    sample = build_labelled_examples(
        documents, good_ids, bad_ids, id_column, text_column
    ).filter("text != ''")
    # Deduplicate texts so that dictionary training data does not leak into the calibration set.
    deduplicated = sample.selectExpr(
        "label", "xxhash64(text) AS key", "binary(text) AS text"
    ).distinct()
    with materialized(deduplicated) as examples:
        start_expr = f"1 + pmod(key, greatest(length(text) - {EXCERPT_BYTES}, 0) + 1)"
        excerpt_expr = f"substring(text, int({start_expr}), {EXCERPT_BYTES}) AS excerpt"
        rows = sorted(examples.selectExpr("label", "key", excerpt_expr).collect())
        rows_by_class = [
            [row for row in rows if row.label == label] for label in (True, False)
        ]
        if not all(rows_by_class):
            odds = (len(rows_by_class[0]) + 1) / (len(rows_by_class[1]) + 1)
            return QualityModel(b"", b"", (0, 0, np.log(odds)))

        held_out_keys = {
            row.key
            for class_rows in rows_by_class
            for row in class_rows[::CALIBRATION_STRIDE]
        }
        excerpts_by_class = _remove_boilerplate(
            [
                bytes(row.excerpt)
                for row in class_rows
                if row.key not in held_out_keys or len(class_rows) == 1
            ]
            for class_rows in rows_by_class
        )
        # Use equal dictionary sizes, as a larger dictionary would compress every text better.
        dict_size = min(
            DICTIONARY_BYTES,
            *(sum(map(len, excerpts)) for excerpts in excerpts_by_class),
        )
        model = QualityModel(
            *(_train_dictionary(excerpts, dict_size) for excerpts in excerpts_by_class)
        )
        # Correct for heavier downsampling of the majority class, which would bias the probabilities.
        good_weight, bad_weight = (
            max(df.count() / max_per_label, 1) for df in labels_by_class
        )
        calibration_set = examples.filter(
            f"key IN ({', '.join(map(str, held_out_keys))})"
        )
        return _calibrate_model(model, calibration_set, good_weight / bad_weight)


def with_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `quality` score from 0 to 1, computed on the full text without truncation.

    Null or empty texts score 0. Rows are scored independently, so identical texts get the same
    score and empty input produces empty output.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("quality double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(model.scores(texts.to_pylist()))], ["quality"]
        )

    return with_struct_fields(
        documents, score(sanitise_text(text_column).cast("binary"))
    )


def fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression weights to labelled features using Newton's method.

    Targets are smoothed away from 0 and 1 so the weights stay finite on perfectly separable data.
    """
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        scores = sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-9 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (scores - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return tuple(weights.tolist())


def _calibrate_model(
    model: QualityModel, examples: DataFrame, odds_factor: float
) -> QualityModel:
    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.evidence(texts.to_pylist()).tolist(), pa.list_(pa.float64())
        )

    features, labels = zip(
        *sorted(examples.select(extract_features("text"), "label").collect())
    )
    *coefficients, intercept = fit_platt_scaling(np.array(features), np.array(labels))
    return replace(model, weights=(*coefficients, intercept + np.log(odds_factor)))


def _remove_boilerplate(excerpts_by_class: Iterable[list[bytes]]) -> list[list[bytes]]:
    """Remove lines that share a word n-gram with several other excerpts.

    Otherwise, a footer common to both classes could end up in only one dictionary and dominate the
    score of every short text that contains it.
    """

    def hash_ngrams(line: bytes) -> set[int]:
        words = line.split()
        return set(map(hash, zip(*(words[offset:] for offset in range(PHRASE_WORDS)))))

    lines_by_class = [
        [excerpt.split(b"\n") for excerpt in excerpts] for excerpts in excerpts_by_class
    ]
    ngram_sets = (
        set().union(*map(hash_ngrams, lines))
        for excerpts in lines_by_class
        for lines in excerpts
    )
    unique_ngrams, counts = np.unique_counts(
        np.fromiter(chain.from_iterable(ngram_sets), np.int64)
    )
    boilerplate = set(unique_ngrams[counts >= BOILERPLATE_EXCERPTS].tolist())
    return [
        [
            b"\n".join(
                line for line in lines if boilerplate.isdisjoint(hash_ngrams(line))
            )
            for lines in excerpts
        ]
        for excerpts in lines_by_class
    ]


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionary(excerpts: list[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    blocks = [block for excerpt in excerpts for block in _blocks(excerpt)]
    try:
        return zstandard.train_dictionary(
            dict_size, blocks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:dict_size]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress
    return np.array(
        [sum(map(len, map(compress, _blocks(text)))) for text in texts], float
    )

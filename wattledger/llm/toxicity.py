"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation yields confirmed toxic texts (positives) but very few confirmed harmless ones
(negatives). The negative-class risk is therefore estimated as the risk on unlabelled text minus
the positives' contribution, weighted by the class prior. A flexible model can drive this estimate
below zero by overfitting the positives, so training takes a corrective step when that happens.

The model is linear in term features: whole words and their prefixes, which cover inflections.
Spark counts the terms and converts texts to sparse rows; numpy fits the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import lengths_to_offsets, split_words
from wattledger.llm.columns import sanitise_text, with_struct_fields
from wattledger.llm.training import sample_ids, sigmoid, build_labelled_examples
from wattledger.sources.folders import materialized
from wattledger.workers import prepare_workers

STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERMS = 4096
# Minimum log-likelihood ratio statistic for a term to be selected (p = 0.01).
MIN_CHI_SQUARED = 6.63
# Cap on a term's count per text, so that no single text dominates vocabulary selection.
MAX_TERM_FREQUENCY = 4
STEPS, STEP_SIZE = 400, 0.1
# The L1 penalty, which is divided by the square root of the number of positive examples.
WEIGHT_PENALTY = 0.005

# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces; other bytes are unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    "u1",
)
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—"


class SparseTermMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The model's terms and their occurrence rates per word of unlabelled text."""

    terms: list[str]
    rates: np.ndarray

    def features(self, texts: pa.Array) -> SparseTermMatrix:
        """Return positive log ratios of term counts to those expected for the text's length."""
        _, (rows, terms, counts), lengths = _count_terms(
            texts, pa.array(self.terms, pa.string())
        )
        log_ratios = np.log1p(counts) - np.log1p(lengths[rows] * self.rates[terms])
        return SparseTermMatrix(
            rows[log_ratios > 0], terms[log_ratios > 0], log_ratios[log_ratios > 0]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight for each of at most `MAX_TERMS` terms."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means more likely to be toxic."""
        features = self.vocabulary.features(texts)
        return sigmoid(_logits(features, len(texts), self.weights, self.bias))


def train_toxicity(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_confirmed: int = 3_000,
    max_unlabelled: int = 12_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model using ids in `confirmed_toxic` as positives and all documents as unlabelled.

    `prior` is the fraction of documents that are toxic. Training samples at most `max_confirmed`
    positive and `max_unlabelled` unlabelled texts, without truncating them. Null texts are treated
    as empty, rows with a null id are skipped, and duplicate rows count once. With no positives, or
    with a prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    prepare_workers(documents.sparkSession)
    positive_ids = sample_ids(confirmed_toxic, id_column, max_confirmed)
    unlabelled_ids = sample_ids(documents, id_column, max_unlabelled)
    with materialized(
        build_labelled_examples(
            documents, positive_ids, unlabelled_ids, id_column, text_column
        )
    ) as examples:
        vocabulary = _select_vocabulary(examples, prior)
        features, is_positive = _collect_features(examples, vocabulary)
    weights, bias = fit_positive_unlabelled(
        features, is_positive, len(vocabulary.terms), prior
    )
    return ToxicityModel(vocabulary, weights, bias)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed on the full text without truncation.

    Null or empty texts score the same as a text with no vocabulary terms. Rows are scored
    independently, so identical texts get identical scores and an empty input gives an empty result.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("toxicity double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(model.scores(texts))], ["toxicity"])

    return with_struct_fields(documents, score(sanitise_text(text_column)))


def fit_positive_unlabelled(
    features: SparseTermMatrix, is_positive: np.ndarray, num_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the corrected sigmoid loss."""
    odds = np.clip(prior, 1e-9, 1) / np.clip(1 - prior, 1e-9, 1)
    parameters = np.append(np.zeros(num_terms), np.log(odds))
    if is_positive.all() or not is_positive.any() or prior in (0, 1):
        return parameters[:-1], parameters[-1]

    # Each example's weight in the positive-class risk and in the estimated negative-class risk.
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    penalty = WEIGHT_PENALTY * prior / np.sqrt(is_positive.sum())
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        scores = sigmoid(
            _logits(features, len(is_positive), parameters[:-1], parameters[-1])
        )
        # Risk cannot be below zero, so if the negative-class estimate is, this step only raises it.
        sample_weights = (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
        logit_gradients = sample_weights * scores * (1 - scores)
        term_gradients = np.bincount(
            features.terms, logit_gradients[features.rows] * features.values, num_terms
        )
        gradient = np.append(term_gradients + penalty, logit_gradients.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= STEP_SIZE * min(1, 4 * (1 - step / STEPS)) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], parameters[-1]


def _logits(
    features: SparseTermMatrix, num_rows: int, weights: np.ndarray, bias: float
) -> np.ndarray:
    return bias + np.bincount(
        features.rows, weights[features.terms] * features.values, num_rows
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseTermMatrix, np.ndarray]:
    """Return the terms (`vocabulary`, or all found), and term and word counts per text."""
    validity, offsets, content = texts.buffers()
    case_folded = pa.py_buffer(_CASE_FOLD_TABLE[np.frombuffer(content or b"", "u1")])
    buffers = [validity, offsets, case_folded]
    words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    whole_words = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION
    ).cast(pa.string())
    word_forms = [whole_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(whole_words, 0, length), "-", ""
        )
        word_forms.append(
            pc.if_else(pc.greater(pc.utf8_length(whole_words), length), stems, None)
        )
    word_forms = pa.concat_arrays(word_forms)
    terms = word_forms.drop_null().unique() if vocabulary is None else vocabulary
    word_to_terms = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()
    word_to_terms = word_to_terms.reshape(1 + len(STEM_LENGTHS), len(whole_words)).T

    lengths = np.diff(words.offsets)
    in_vocabulary = (word_to_terms >= 0).any(axis=1)[words.indices]
    rows = np.repeat(np.arange(len(texts)), lengths)[in_vocabulary]
    term_ids = word_to_terms[words.indices[in_vocabulary]]
    packed_keys, counts = np.unique(
        (rows[:, None] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return (
        terms,
        SparseTermMatrix(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts),
        lengths,
    )


def _sum_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts by label and term within each batch. The null term holds the total word count."""
    for batch in batches:
        for label in (True, False):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            terms, (_, term_ids, counts), lengths = _count_terms(texts)
            metrics = {
                "occurrences": counts,
                "mentions": counts.clip(max=MAX_TERM_FREQUENCY),
            }
            sums = {
                name: np.append(
                    np.bincount(term_ids, values, len(terms)), float(lengths.sum())
                )
                for name, values in metrics.items()
            }
            term_keys = pa.concat_arrays([terms, pa.nulls(1, terms.type)])
            yield pa.record_batch(
                {"term": term_keys, "label": np.full(len(term_keys), label), **sums}
            )


def _select_vocabulary(examples: DataFrame, prior: float) -> Vocabulary:
    """Select the terms most significantly overrepresented in positive versus unlabelled texts.

    In a large sample, even small differences in common words are significant. A term must therefore
    also be about twice as frequent in positives, or less when a high prior rules out such a lift.
    """
    schema = "term string, label boolean, occurrences double, mentions double"
    totals = (
        examples.mapInArrow(_sum_term_counts, schema)
        .groupBy("term")
        .agg(
            F.expr("sum(if(label, mentions, 0)) AS toxic"),
            F.expr("sum(if(label, 0, mentions)) + 1 AS usual"),
            F.expr("sum(if(label, 0, occurrences)) AS occurrences"),
        )
        .filter("toxic > 0")
    )
    with materialized(totals) as term_counts:
        word_totals = term_counts.filter("term IS NULL").first()
        if word_totals is None:
            return Vocabulary([], np.zeros(0))
        toxic_fraction = word_totals.toxic / (word_totals.toxic + word_totals.usual)
        toxic, unlabelled = F.col("toxic"), F.col("usual")
        g_statistic = 2 * (
            toxic * F.log(toxic / (toxic + unlabelled) / toxic_fraction)
            + unlabelled
            * F.log(unlabelled / (toxic + unlabelled) / (1 - toxic_fraction))
        )
        lift = (toxic / word_totals.toxic) / (unlabelled / word_totals.usual)
        top_terms = (
            term_counts.filter(
                (lift > 2 / (1 + prior)) & (g_statistic >= MIN_CHI_SQUARED)
            )
            .orderBy(g_statistic.desc(), "term")
            .limit(MAX_TERMS)
            .collect()
        )
    rates = np.array([row.occurrences for row in top_terms]) / word_totals.usual
    return Vocabulary([row.term for row in top_terms], rates)


def _collect_features(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseTermMatrix, np.ndarray]:
    """Collect the sparse feature matrix and labels, bounded by the sample and vocabulary sizes."""

    @F.arrow_udf("array<struct<term: int, value: float>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, terms, values = vocabulary.features(texts)
        fields = [pa.array(terms.astype("i4")), pa.array(values.astype("f4"))]
        entries = pa.StructArray.from_arrays(fields, ["term", "value"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    table = examples.select(
        "label", "id", extract_features("text").alias("cells")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("id", "ascending")])
    feature_lists = table["cells"].combine_chunks()
    terms, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = feature_lists.value_parent_indices().to_numpy()
    return SparseTermMatrix(rows, terms, values), table["label"].to_numpy()

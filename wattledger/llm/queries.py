"""Predefined queries that apply each corpus operator to the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `embeddings` (vec_id, embedding). A quarter of the documents are held out from training,
so their scores show how a model performs on unseen text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import byte_bpe
from wattledger.llm.embedding_dedup import embedding_groups
from wattledger.llm.language import LanguageProfiles, train_profiles, with_language
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.packing import pack
from wattledger.llm.quality import train_quality, with_quality
from wattledger.llm.secret_scan import redact_secrets, train_forest
from wattledger.llm.simhash import simhash_groups
from wattledger.llm.starter_findings import generate_synthetic_findings
from wattledger.llm.top_k import top_matches
from wattledger.llm.toxicity import train_toxicity, with_toxicity
from wattledger.sources.dataset import get_parquet_path

HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXIC_FROM, GOOD_FROM = 0.3, 0.7

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_parquet_path(data_dir, table))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def train_corpus_profiles(spark: SparkSession, data_dir: str) -> LanguageProfiles:
    """Train language profiles on all documents in the training split."""
    return train_profiles(_filter_training_rows(read_corpus(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Non-toxic labels are only used to estimate the class prior."""
    documents = read_corpus(spark, data_dir)
    labels = _filter_training_rows(read_corpus(spark, data_dir, "labels"))
    prior = labels.selectExpr("nvl(avg(int(toxic = 1)), 0)").first()[0]
    model = train_toxicity(
        _filter_training_rows(documents), labels.filter("toxic = 1"), prior
    )
    return _select_predictions(
        with_toxicity(documents, model), F.col("toxicity"), TOXIC_FROM
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using the compression-based model."""
    documents = read_corpus(spark, data_dir)
    model = train_quality(
        documents, _filter_training_rows(read_corpus(spark, data_dir, "labels"))
    )
    return _select_predictions(
        with_quality(documents, model), F.col("quality"), GOOD_FROM
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score how well it matches that language's profile."""
    predictions = with_language(
        read_corpus(spark, data_dir), train_corpus_profiles(spark, data_dir)
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "language AS lang_pred",
        "language_score AS score",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks_file = tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return byte_bpe.encode(read_corpus(spark, data_dir), ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.packed(), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, ranks_file), 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document chunk to its sequence. A chunk fills its sequence, so the offset is 0."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack(read_corpus(spark, data_dir), tokenizer_file, END_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1)::INT - 1 AS number
    FROM documents
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
        [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> '' WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS goes
    FROM (
        FROM windows WHERE last_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
    )
), changed AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS remaining,
        list(number::INT ORDER BY number) FILTER (goes) AS removed
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id HAVING bool_or(goes)
)
SELECT doc_id, coalesce(remaining, text) AS text, coalesce(removed, []) AS removed_lines
FROM documents LEFT JOIN changed USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, returning the cleaned text and removed lines."""
    cleaned = remove_repeated_lines(read_corpus(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_lines")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its credentials redacted, along with the redacted spans."""
    scanned = redact_secrets(
        read_corpus(spark, data_dir), train_forest(generate_synthetic_findings(spark))
    )
    return scanned.select("doc_id", "text", "n_candidates", "secrets")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine >= 0.9), its component, and whether it is the one kept."""
    groups = embedding_groups(read_corpus(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return top_matches(embeddings.filter("vec_id % 50 = 0"), embeddings)


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT ({HELD_OUT})")


def _select_predictions(
    scored_documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    held_out = F.expr(HELD_OUT).alias("held_out")
    return scored_documents.select("doc_id", held_out, score.alias("score"), predicted)

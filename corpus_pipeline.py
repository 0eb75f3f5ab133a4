"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last return only the columns of the `documents` table. Empty input produces empty output, and texts
are never truncated, regardless of length.

When run as a job, `spark-submit corpus_pipeline.py DATA_DIR FOLDER` checkpoints each stage's output
in FOLDER and resumes from those checkpoints on a rerun.
"""

import argparse
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import queries
from wattledger.llm.language import with_language
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.packing import pack
from wattledger.llm.secret_scan import redact_secrets, train_forest
from wattledger.llm.simhash import drop_near_duplicates
from wattledger.llm.stages import run_stages
from wattledger.llm.starter_findings import generate_synthetic_findings
from wattledger.session import build_session
from wattledger.sources.folders import materialize, scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Random letters from a known alphabet score about 0.2; text in a trained language scores >= 0.4.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or matches no corpus language.

    Language profiles are trained on the data directory. If it has no language labels, all documents
    are kept. Nulls in other columns are ignored, and duplicate rows are treated identically.
    """
    profiles = queries.train_corpus_profiles(spark, sf_dir)
    if profiles.names:
        docs = with_language(docs, profiles).filter(
            F.col("language_score") >= MIN_LANGUAGE_SCORE
        )
    return docs.select(*DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents left blank as a result.

    Texts that were already null or empty are kept. Rows with the same ID and text count as one
    document.
    """
    has_removed_lines = F.size("removed_lines") > 0
    return _refresh_char_counts(
        remove_repeated_lines(docs).filter(
            ~has_removed_lines | F.col("text").rlike(r"\S")
        ),
        has_removed_lines,
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked by a SimHash Hamming distance of at most 2.

    Null and empty texts form one cluster. One copy of a duplicate row is kept, and the same applies
    to a row with a null ID.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, keeping all rows, including nulls and duplicates."""
    redacted_df = redact_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    return _refresh_char_counts(redacted_df, F.size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token ID sequences. Null or empty text yields only the end token ID."""
    return pack(
        docs, queries.tokenizer_path(queries.WORD_TOKENIZER_FILE), queries.END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", keep_first_of_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's materialized output."""
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        docs = spark.read.parquet(
            run_stages(spark, upstream_stages, sf_dir, scratch_dir)[-1].result
        )
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Turn a data folder's documents into training sequences, skipping the finished stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("folder", help="where the results of all stages are kept")
    parser.add_argument("--master", help="leave this out under spark-submit")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    run_stages(build_session(args.master), STAGES, args.data_dir, args.folder)


def _refresh_char_counts(docs: DataFrame, text_changed: Column) -> DataFrame:
    """Recompute `n_chars` where the text changed and select the `documents` columns."""
    n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()

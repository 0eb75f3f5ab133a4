"""Tests for the built-in corpus queries and the pipeline on sample and edge-case tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpus import documents
from tests.rows import values
from wattledger.llm import queries
from wattledger.sources.dataset import get_parquet_path
from wattledger.sources.folders import materialize

TABLES = ("documents", "labels", "embeddings")
SCORE_SCHEMA = "doc_id int64, held_out bool, score double, predicted int32"
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: SCORE_SCHEMA,
    queries.quality_scores: SCORE_SCHEMA,
    queries.language_predictions: "doc_id int64, held_out bool, lang_pred string, score double",
    queries.byte_bpe_round_trip: "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256",
    queries.packed_sequences: "doc_id int64, start int64, length int64, ids_crc32 int64, "
    "doc_tokens int64, sequence_id int64, offset int64",
    queries.deduplicated_lines: "doc_id int64, text string, removed_lines",
    queries.simhash_duplicates: "doc_id int64, fingerprint string, component_id int64",
    queries.redacted_secrets: "doc_id int64, text string, n_candidates int32, secrets",
    queries.embedding_duplicates: "vec_id int64, n_links int64, component_id int64, kept bool",
    queries.nearest_vectors: "query_id int64, rank int32, vec_id int64, score int64",
}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run every query on the medium sample, several at a time since each is mostly idle."""
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda query: query(spark, folders["medium"]).toArrow(), EXPECTED_SCHEMAS
        )
        return dict(zip(EXPECTED_SCHEMAS, tables))


@pytest.fixture(scope="module")
def sql(folders, results):
    """Yield a DuckDB SQL runner for the medium sample, with results registered by query name."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{get_parquet_path(folders['medium'], name)}'"
            )
        for query, result in results.items():
            conn.register(query.__name__, result)
        yield conn.sql


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(results, query):
    actual_schema = ", ".join(
        f"{field.name} {field.type}" for field in results[query].schema
    )
    assert (
        actual_schema.startswith(EXPECTED_SCHEMAS[query])
        and results[query].num_rows > 0
    )


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.nearest_vectors])
def test_query_matches_reference_sql(results, sql, query):
    expected = sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
    actual = sql(f"FROM {query.__name__}")
    assert actual.types == expected.types and sorted(actual.fetchall()) == sorted(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    ("query", "right", "least"),
    [
        ("toxicity_scores", "predicted = toxic", 0.95),
        ("quality_scores", "predicted = quality", 0.95),
        ("language_predictions", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(sql, query, right, least):
    from_clause = (
        f"{query} JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    )
    ((accuracy,),) = sql(
        f"SELECT avg(({right})::INT) FROM {from_clause} WHERE held_out"
    ).fetchall()
    assert accuracy >= least
    for doc_id, held_out, score in sql(
        f"SELECT doc_id, held_out, score FROM {query}"
    ).fetchall():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )


def test_held_out_labels_do_not_leak_into_scores(spark, folders, results, tmp_path):
    for table, label_columns in {
        "documents": ["lang"],
        "labels": ["toxic", "quality"],
    }.items():
        df = queries.read_corpus(spark, folders["medium"], table)
        wrong_label_sql = "'xx'" if table == "documents" else "1 - {}"
        corrupted_labels = {
            c: F.expr(f"if({queries.HELD_OUT}, {wrong_label_sql.format(c)}, {c})")
            for c in label_columns
        }
        df.withColumns(corrupted_labels).write.parquet(
            get_parquet_path(str(tmp_path), table)
        )
    for query in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.language_predictions,
    ):
        assert_tables_equal(query(spark, str(tmp_path)), results[query])


def test_byte_bpe_round_trips_every_document(sql):
    pairs = sql(
        "SELECT text, decoded_sha256 FROM byte_bpe_round_trip NATURAL JOIN documents"
    )
    assert all(
        hashlib.sha256(text.encode()).hexdigest() == digest
        for text, digest in pairs.fetchall()
    )


def test_each_pipeline_stage_produces_expected_output(spark, folders, sql):
    quality_texts_sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    sample_rows = sql(
        f"{quality_texts_sql} AND n_chars > 900 ORDER BY md5(text) LIMIT 7"
    ).fetchall()
    a, b, c, d, e, f, g = (" ".join(text.split()) for (text,) in sample_rows)
    # The password is a dummy test value.
    texts = [
        None,
        "1 + 1",
        "漢字",
        f"{a}\n{b}\n{c}",
        f"{a}\n{b}\n{c}",
        f"{d}\n{a}\n{b}\n{c}",
        e,
    ]
    texts += [f" {e}  ", f"{f} password=7c1e09ab54d2f86e31", f"{g} " * 300]
    docs = documents(spark, [*enumerate(texts), (6, e)], "lang", "source")
    docs, ids_per_stage = docs.withColumn("n_chars", F.expr("bigint(length(text))")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folders["small"]), "stage")
        assert docs.dtypes == queries.read_corpus(spark, folders["small"]).dtypes
        ids_per_stage.append(
            "".join(str(doc_id) for (doc_id,) in values(docs, "doc_id"))
        )
    assert ids_per_stage == ["34566789", "3566789", "35689", "35689"]
    expected_texts = [texts[3], d, e, f"{f} password=[SECRET]", texts[9]]
    assert [row[1:] for row in values(docs, "doc_id text n_chars")] == [
        (x, len(x)) for x in expected_texts
    ]

    sequences_df = corpus_pipeline.pack_sequences(spark, docs, folders["small"])
    totals_df = sequences_df.groupBy("doc_id", "doc_tokens").sum("length")
    assert [
        doc_tokens == total_length for _, doc_tokens, total_length in values(totals_df)
    ] == [True] * 5


def test_pipeline_handles_empty_input(spark, folders, tmp_path):
    schema = pq.read_schema(get_parquet_path(folders["small"], "documents"))
    pq.write_table(schema.empty_table(), get_parquet_path(str(tmp_path), "documents"))
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id token_ids") == []

"""Byte-level BPE encoding in overlapping chunks, and decoding.

A regex splits each text into pre-tokens, and BPE merges are applied to each one independently.
Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start
inside a pre-token, so its first boundaries can be wrong. However, the regex has no lookbehind: once
adjacent chunks agree on a boundary, they agree on all later ones, so they are stitched there.

If a pre-token is longer than the overlap, there is no shared boundary and the surrounding chunks
are encoded as one span. Texts that fit in one chunk need no stitching and skip the shuffles.
"""

import base64
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.batches import TokenCache, lengths_to_offsets
from wattledger.llm.columns import evaluate_once, sanitise_text
from wattledger.llm.pre_tokens import pre_tokenise
from wattledger.workers import prepare_workers

# Truncating a text only affects pre-token boundaries within this many characters of the cut.
_BOUNDARY_MARGIN = 3
_PIECE_CACHE_SIZE = 300_000


def encode(
    documents: DataFrame,
    ranks_file: str,
    chunk_length: int = 32_768,
    overlap: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document and return its id and `token_ids`, identical to unchunked encoding.

    `ranks_file` has one base64 token and its rank per line. There are no special tokens. Chunk
    sizes are in characters and never affect the result. Null or empty texts produce no tokens.
    There is one output row per input row, including duplicate rows and null or duplicate ids.
    Empty input produces empty output.
    """
    if not 2 * _BOUNDARY_MARGIN < overlap <= chunk_length:
        raise ValueError(
            f"the overlap must be above {2 * _BOUNDARY_MARGIN} and fit in a chunk"
        )
    ranks = _broadcast_ranks(documents.sparkSession, ranks_file)

    @F.arrow_udf("array<int>")
    def encode_chunk(texts: pa.Array) -> pa.Array:
        return _encode_pre_tokens(ranks, (pre_tokenise(text.as_py()) for text in texts))

    df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    is_long = (F.octet_length("text") > chunk_length).eqNullSafe(True)
    short_df = df.filter(~is_long).select(
        "id", evaluate_once(encode_chunk(sanitise_text("text")))
    )
    chunks = _pre_tokenise_chunks(df.filter(is_long), chunk_length, overlap)
    long_df = _encode_spans(_stitch_chunks(chunks, chunk_length, overlap), ranks)
    return short_df.union(long_df).toDF(id_column, "token_ids")


def decode(
    spark: SparkSession, ranks_file: str, token_ids_column: str = "token_ids"
) -> Column:
    """Decode token ids to bytes. The result is valid UTF-8 only if no character is truncated.

    An empty array decodes to empty bytes. A null array, null id or unknown id yields null.
    """
    ranks = _broadcast_ranks(spark, ranks_file)

    @F.arrow_udf("binary")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        tokens = _get_token_bytes(ranks.value)
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        pieces = tokens.take(pc.if_else(in_range, ids, None))
        grouped = pa.ListArray.from_arrays(
            id_lists.offsets, pieces, mask=id_lists.is_null()
        )
        return pc.binary_join(grouped, b"")

    return decode_tokens(token_ids_column)


def packed(token_ids_column: str = "token_ids") -> Column:
    """Pack the output of `encode` as little-endian uint32, the format data loaders expect."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_numpy()
        return pa.array(
            [ids[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
        )

    return pack(token_ids_column)


def _pre_tokenise_chunks(df: DataFrame, length: int, overlap: int) -> DataFrame:
    """Return one row per `chunk` of each distinct `document`, with pre-token offsets in `ends`."""

    @F.arrow_udf("array<string>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        def split_text(text: str) -> list[str]:
            starts = range(0, max(len(text) - overlap, 1), length)
            return [text[start : start + length + overlap] for start in starts]

        return pa.array(
            [split_text(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    @F.arrow_udf("array<int>")
    def find_end_offsets(chunks: pa.Array) -> pa.Array:
        offsets = (
            accumulate(map(len, pre_tokenise(chunk.as_py()))) for chunk in chunks
        )
        return pa.array(
            [np.fromiter(ends, np.int32) for ends in offsets], pa.list_(pa.int32())
        )

    doc_key = F.struct("id", F.sha2("text", 256).alias("digest")).alias("document")
    # Hash in a separate projection, or the whole text would be rehashed for every chunk.
    return (
        df.select(doc_key, "text")
        .select(
            "document",
            F.posexplode(chunk_texts(sanitise_text("text"))).alias("number", "chunk"),
        )
        .groupBy("document", "number", "chunk")
        .agg(F.count("*").alias("copies"))
        .withColumn("ends", find_end_offsets("chunk"))
    )


def _stitch_chunks(chunks: DataFrame, length: int, overlap: int) -> DataFrame:
    """Stitch chunks into contiguous spans aligned to pre-token boundaries, with their `ends`."""
    over_clause = "OVER (PARTITION BY document ORDER BY number)"
    safe_end = length + overlap - _BOUNDARY_MARGIN
    overlap_ends = (
        f"transform(filter(ends, e -> e + {length} <= {safe_end}), e -> e + {length})"
    )
    bounds_df = (
        chunks.selectExpr("*", f"lead({overlap_ends}) {over_clause} AS next_ends")
        .selectExpr("*", "array_min(array_intersect(ends, next_ends)) AS seam")
        .selectExpr(
            "*", f"coalesce(seam, nvl2(next_ends, {safe_end}, length(chunk))) AS stop"
        )
        .selectExpr(
            "*",
            f"lag(stop, 1, {length}) {over_clause} - {length} AS start",
            f"count(seam) {over_clause} - nvl2(seam, 1, 0) AS span",
        )
    )
    part_expr = f"""struct(
        number * {length} + start AS start,
        substring(chunk, start + 1, stop - start) AS text,
        transform(filter(ends, e -> e > start AND e <= stop), e -> number * {length} + e) AS ends
    )"""
    return (
        bounds_df.groupBy("document", "copies", "span")
        .agg(F.expr(f"sort_array(collect_list({part_expr})) AS parts"))
        .selectExpr(
            "document",
            "copies",
            "parts[0].start AS start",
            "array_join(parts.text, '') AS text",
            "flatten(parts.ends) AS ends",
        )
    )


def _encode_spans(spans: DataFrame, ranks: Broadcast) -> DataFrame:
    """Encode spans in parallel, concatenate the ids per document and restore duplicate rows."""

    @F.arrow_udf("array<int>")
    def encode_span(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def split_span(
            text: pa.Scalar, start: pa.Scalar, span_ends: pa.Scalar
        ) -> list[str]:
            content = text.as_py()
            offsets = (span_ends.values.to_numpy() - start.as_py()).tolist()
            return [content[begin:end] for begin, end in pairwise([0, *offsets])]

        return _encode_pre_tokens(ranks, map(split_span, texts, starts, ends))

    return (
        spans.repartition("document", "start")
        .withColumn("ids", encode_span("text", "start", "ends"))
        .groupBy("document", "copies")
        .agg(F.expr("flatten(sort_array(collect_list(struct(start, ids))).ids) AS ids"))
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select("document.id", "ids")
    )


def _encode_pre_tokens(ranks: Broadcast, texts: Iterable[list[str]]) -> pa.Array:
    """Encode pre-tokenised texts into lists of token ids."""
    cache = _get_piece_cache(ranks.value)
    encoded = [b"".join(cache.packed(pieces)) for pieces in texts]
    offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<i4"))


def _broadcast_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    """Broadcast the contents of the ranks file. Its size does not depend on the corpus."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(ranks_file).read_bytes())


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_piece_cache(content: bytes) -> TokenCache:
    # The pattern matches an entire pre-token, so tiktoken only applies the BPE merges.
    encoder = tiktoken.Encoding(
        "pieces",
        pat_str=r"(?s).+",
        mergeable_ranks=_parse_ranks(content),
        special_tokens={},
    )
    return TokenCache(
        lambda pieces: map(encoder.encode_ordinary, pieces), _PIECE_CACHE_SIZE
    )


@lru_cache(maxsize=1)
def _get_token_bytes(content: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(content).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())

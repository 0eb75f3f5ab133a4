"""Tests for encoding and packing against reference tokenizers, on synthetic and edge-case text."""

import base64
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sort_nulls_first, generate_text, vocabulary
from tests.rows import values
from wattledger.llm import byte_bpe
from wattledger.llm.packing import pack, write_buckets
from wattledger.llm.pre_tokens import pre_tokenise

# The pre-tokenizer regex as published with the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXT_FRAGMENTS = [
    *" \n\t'sretlvmd!.19é漢😀́ \x1c\x85İΣ",
    "'re",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
]
EDGE_CASE_ROWS = [
    (None, "no id " * 9),
    (None, None),
    (-1, ""),
    (-2, " "),
    (-3, "one id " * 9),
]
EDGE_CASE_ROWS += [(-3, "two texts " * 9), *[(-4, "a repeated row " * 9)] * 3]
EDGE_CASE_ROWS += [(-5, "recent\u088f's digits 1\U00011de0's " * 9)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(300)
    ]
    for fragment in ("a", " ", "7", "!", "'s", "\n", "漢"):
        texts += [
            "x" * prefix_length + "!'" + fragment * 70 + "'re b"
            for prefix_length in range(17)
        ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def build_reference_encoder(ranks_file: str):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("length", "overlap"), [(7, 7), (16, 9), (40, 20), (32_768, 256)]
)
def test_chunked_encoding_matches_unchunked_and_round_trips(
    spark, rows, length, overlap
):
    if length > 1000:
        rows = [*rows, (-9, generate_text(Random(2), 200_000, "bb") + "z" * 70_000)]
    ranks_file = vocabulary("byte_bpe_50k.tiktoken")
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks_file, length, overlap)
    decoded_col = byte_bpe.decode(spark, ranks_file)
    actual = values(
        encoded_df.withColumns({"decoded": decoded_col, "packed": byte_bpe.packed()})
    )

    reference_encode = build_reference_encoder(ranks_file)
    expected = sort_nulls_first(
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert [row[:3] for row in actual] == expected
    assert all(np.frombuffer(row[3], "<u4").tolist() == row[1] for row in actual)


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_unicode_character_classes_match_tiktoken(plane):
    code_points = (
        cp for cp in range(plane << 16, plane + 1 << 16) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"a{chr(cp)}1{chr(cp)}!" for cp in code_points)
    # Only "a", "1" and "!" merge with an adjacent byte, so the IDs reveal each pre-token boundary.
    tokens = {bytes([byte]) for byte in range(256)}
    tokens |= {
        x
        for t in tokens
        for marker in (b"a", b"1", b"!")
        for x in (marker + t, t + marker)
    }
    ranks = {token: rank for rank, token in enumerate(sorted(tokens))}
    reference_encoder, no_split_encoder = (
        tiktoken.Encoding(
            "marks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (PATTERN, "(?s).+")
    )
    actual = [
        token
        for pre_token in pre_tokenise(text)
        for token in no_split_encoder.encode_ordinary(pre_token)
    ]
    assert np.array_equal(actual, reference_encoder.encode_ordinary(text))


def test_decode_concatenates_raw_bytes_and_returns_null_for_unknown_ids(spark):
    values_sql = "(1, array(165)), (2, array()), (3, NULL), (4, array(0, 50256)), (5, array(-1, NULL))"
    decoded_col = byte_bpe.decode(spark, vocabulary("byte_bpe_50k.tiktoken"))
    actual = values(
        spark.sql(f"FROM VALUES {values_sql} AS t(n, token_ids)").select(
            "n", decoded_col
        )
    )
    assert actual == [(1, b"\xe9"), (2, b""), (3, None), (4, None), (5, None)]


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    empty_df = documents(spark, [])
    ranks_file = vocabulary("byte_bpe_50k.tiktoken")
    assert values(byte_bpe.encode(empty_df, ranks_file)) == []
    assert values(pack(empty_df, vocabulary("word_bpe_49k.json"), 1)) == []
    with pytest.raises(ValueError, match="overlap"):
        byte_bpe.encode(empty_df, ranks_file, chunk_length=10, overlap=11)
    with pytest.raises(ValueError, match="power of two"):
        pack(empty_df, vocabulary("word_bpe_49k.json"), 1, max_length=1000)


@pytest.mark.parametrize(
    ("name", "max_length"), [("word_bpe_49k.json", 2048), ("byte_bpe_50k.json", 16)]
)
def test_pack_splits_documents_into_power_of_two_sequences(
    spark, rows, name, max_length
):
    rows = [*rows, (-9, generate_text(Random(3), 30_000))]
    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** int(np.log2(len(ids) - start)))
            sequence_bytes = ids[start : start + length].tobytes()
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    sequence_bytes,
                    zlib.crc32(sequence_bytes),
                )
            )
            start += length

    sequences_df = pack(documents(spark, rows), vocabulary(name), 1, max_length)
    actual = values(
        sequences_df, "doc_id start length doc_tokens token_ids ids_crc32 sequence_id"
    )
    assert [row[:-1] for row in actual] == sort_nulls_first(expected)
    lengths = {row[-1]: row[2] for row in actual}
    assert [lengths[sequence_id] for sequence_id in sorted(lengths)] == sorted(
        row[2] for row in actual
    )


def test_buckets_are_independent_of_input_partitioning(spark, rows, tmp_path):
    docs = documents(spark, rows)
    tokenizer_file = vocabulary("word_bpe_49k.json")
    write_buckets(
        pack(docs.repartition(5), tokenizer_file, 1, 8), f"{tmp_path}/buckets"
    )
    partition_dirs = sorted(path.name for path in tmp_path.glob("buckets/length=*"))
    assert partition_dirs == ["length=1", "length=2", "length=4", "length=8"]
    columns = "sequence_id doc_id start length"
    actual = values(spark.read.parquet(f"{tmp_path}/buckets"), columns)
    assert actual == values(pack(docs, tokenizer_file, 1, 8), columns)

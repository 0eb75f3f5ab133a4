"""Build training sequences using power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its length: 2,600 tokens become
2,048 + 512 + 32 + 8. Each chunk is its own sequence, so sequences never span documents or need
padding. Sequences of equal length form a bucket, from which a trainer samples whole batches.

Token ids are stored as little-endian unsigned 32-bit integers, the format data loaders expect.
"""

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.batches import TokenCache, split_words
from wattledger.llm.columns import let, sanitise_text
from wattledger.workers import prepare_workers

ID_BYTES = 4

# Sequence id layout, from high to low bits: length bucket, lane (hash partition), position in lane.
_LANE_BITS, _PLACE_BITS = 18, 38
_WORD_CACHE_SIZE = 650_000
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,:;!?)#$%&*]*)")
_PROBE_TEXT = (
    "It's  A\tprobe,\n\nOF 12 Words: café (x) Unheardofly?! e.g. &c; so) end... \r\n"
)


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append `eos_token_id`, and split into sequences of up to `max_length`.

    `tokenizer_file` is a `tokenizers` JSON file, and `max_length` must be a power of two. Each
    output row has the document id, `doc_tokens`, the `start` offset in the document, `length`,
    `token_ids`, their checksum `ids_crc32`, and a unique `sequence_id`. Sorting by `sequence_id`
    orders the buckets by ascending length, with a deterministic shuffle within each bucket.

    Texts are never truncated. A null or empty text produces one sequence containing only the EOS
    token. Duplicate rows and rows with null or duplicate ids are all packed. Empty input produces
    no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    @F.arrow_udf("binary")
    def tokenise(texts: pa.Array) -> pa.Array:
        return _build_encoder(definition.value)(texts)

    token_ids = F.concat(
        tokenise(sanitise_text(text_column)), F.lit(struct.pack("<I", eos_token_id))
    )
    chunks = (
        documents.select(F.col(id_column).alias("id"), token_ids.alias("ids"))
        .select(
            "id",
            F.inline(let(F.col("ids"), lambda ids: _split_token_ids(ids, max_length))),
        )
        .withColumn("ids_crc32", F.crc32("token_ids"))
    )
    return _assign_sequence_ids(chunks).withColumnRenamed("id", id_column)


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write the output of `pack` to a new directory as Parquet, partitioned by length."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(output_dir)


def _split_token_ids(token_ids: Column, max_length: int) -> Column:
    """Split token ids into full-length chunks plus one chunk per set bit of the remainder."""
    num_tokens = (F.length(token_ids) / ID_BYTES).cast("long")

    def build_chunk(start: Column, length: Column) -> Column:
        byte_pos = (start * ID_BYTES + 1).cast("int")
        num_bytes = (length * ID_BYTES).cast("int")
        return F.struct(
            start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            num_tokens.alias("doc_tokens"),
            F.substring(token_ids, byte_pos, num_bytes).alias("token_ids"),
        )

    full_lengths = F.array_repeat(
        F.lit(max_length), (num_tokens / max_length).cast("int")
    )
    powers = [1 << bit for bit in reversed(range(max_length.bit_length() - 1))]
    tail_lengths = F.filter(
        F.lit(powers).cast("array<long>"), lambda n: num_tokens.bitwiseAND(n) > 0
    )
    return F.concat(
        F.transform(
            full_lengths, lambda length, index: build_chunk(index * length, length)
        ),
        F.transform(
            tail_lengths,
            lambda length: build_chunk(num_tokens - num_tokens % (2 * length), length),
        ),
    )


def _assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Add `sequence_id`. Buckets are few, so hash-partition each into lanes for parallelism."""
    lane = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(1 << _LANE_BITS))
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    lane_window = Window.partitionBy("lane").orderBy(
        "id", "start", "ids_crc32", "doc_tokens"
    )
    return (
        chunks.withColumn("lane", F.shiftleft(bucket, _LANE_BITS) + lane)
        .withColumn("place", F.row_number().over(lane_window) - 1)
        .withColumn("sequence_id", F.shiftleft("lane", _PLACE_BITS) + F.col("place"))
        .drop("lane", "place")
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed token ids.

    If the tokenizer discards whitespace, a word's ids do not depend on its context and can be
    cached per worker. If preprocessing only lowercases a plain word and splits off punctuation,
    the word is passed directly to the tokenizer's model. Each fast path is used only if it matches
    the library's output on a probe text; together they give a 5x speedup.
    """
    # Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenise = tokenizer.model.tokenize

    def encode_with_tokenizer(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def encode_with_model(words: list[str]) -> Iterator[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            encode_with_tokenizer(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        for match in matches:
            tokens = match and model_tokenise(match[1].lower()) + model_tokenise(
                match[2]
            )
            yield [token.id for token in tokens] if match else next(fallback_ids)

    def encode_strings(cache: TokenCache, strings: pa.Array) -> pa.Array:
        return pa.array(
            cache.packed(strings.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )

    def encode_by_word(cache: TokenCache, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        token_ids = encode_strings(cache, words.distinct).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, token_ids), b"")

    reference_encoder = partial(encode_strings, TokenCache(encode_with_tokenizer, 0))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = pa.array([_PROBE_TEXT, *(f"a{token.content}" for token in added_tokens)])
    for encode in (encode_with_model, encode_with_tokenizer):
        fast_encoder = partial(encode_by_word, TokenCache(encode, _WORD_CACHE_SIZE))
        if fast_encoder(probe) == reference_encoder(probe):
            return fast_encoder
    return reference_encoder

"""Corpus-wide deduplication of repeated line sequences.

Each sliding window of consecutive lines is hashed. Its earliest occurrence is found with an
aggregation that Spark combines map-side, and is broadcast for the most frequent windows. A hot key,
such as a footer in a third of all documents, therefore never ends up in a single task. The search
uses only hashes and line numbers; the texts are joined once, to remove the duplicate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import let, temp_column_name, with_struct_fields
from wattledger.operators.lookups import skew_aware_join
from wattledger.sources.folders import materialize, scratch_tables

_TRIM_CHARS = " \t\r"
# Use two 64-bit hashes: a single one would have collisions in a corpus of a trillion windows.
_HASH_COLUMNS = ["hash_0", "hash_1"]
_POSITION_EXPR = "struct(document, first)"


def remove_repeated_lines(
    documents: DataFrame,
    window_size: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the earliest occurrence of each run of `window_size` consecutive lines.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines do not count towards a window, but are removed with a window that encloses them.
    Occurrences are ordered by id, then line number. A line is removed if any later occurrence
    covers it, even if it also belongs to an earliest occurrence.

    Adds `removed_lines`, the zero-based numbers of those lines. No rows are dropped: a text that
    loses all lines becomes empty, and null texts or texts shorter than a window are unchanged.
    Rows with the same id and text count as one document and get the same result. Null ids sort
    last, and different texts with the same id are ordered by hash. Long texts are not truncated.
    Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one line, not {window_size}")
    ids = F.col(id_column)
    doc_key = F.struct(
        ids.isNull().alias("nameless"),
        ids.alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )
    # Hash in a separate projection, or the whole text would be rehashed for every window.
    keyed_df = documents.select(
        doc_key.alias("document"), F.col(text_column).alias("text")
    )
    occurrences = keyed_df.select(
        "document", F.inline(_hash_line_windows("text", window_size))
    )
    with scratch_tables(documents.sparkSession) as checkpoint:
        occurrences = checkpoint(occurrences)
        duplicates = skew_aware_join(
            occurrences, checkpoint(_find_duplicate_windows(occurrences)), _HASH_COLUMNS
        )
        removals = materialize(_find_duplicate_lines(duplicates), "removed-lines")

    key_column = temp_column_name()
    lines_column = temp_column_name()
    # Removals grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    removals = removals.toDF(key_column, lines_column).hint("shuffle_hash")
    removed = F.coalesce(lines_column, F.array().cast("array<int>"))
    deduped_text = F.when(
        F.size(removed) > 0, _remove_lines(text_column, removed)
    ).otherwise(F.col(text_column))
    return with_struct_fields(
        documents.join(removals, doc_key == F.col(key_column), "left"),
        F.struct(deduped_text.alias(text_column), removed.alias("removed_lines")),
    ).drop(key_column, lines_column)


def _hash_line_windows(text_column: str, window_size: int) -> Column:
    """Return an array with the hashes and the `first` and `last` line numbers of each window."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("content")
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(line: Column, start: Column) -> Column:
            contents = [
                lines[start + offset]["content"] for offset in range(window_size)
            ]
            return F.struct(
                *(
                    F.xxhash64(F.lit(name), *contents).alias(name)
                    for name in _HASH_COLUMNS
                ),
                line["number"].alias("first"),
                lines[start + (window_size - 1)]["number"].alias("last"),
            )

        n_windows = F.greatest(F.size(lines) - (window_size - 1), F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), hash_window)

    non_blank_lines = F.filter(
        F.transform(F.split(text_column, "\n"), to_line_struct),
        lambda x: x["content"] != "",
    )
    return let(non_blank_lines, build_windows)


def _find_duplicate_windows(occurrences: DataFrame) -> DataFrame:
    """Return the windows that occur more than once, with their `earliest` position and `count`."""
    return (
        occurrences.groupBy(*_HASH_COLUMNS)
        .agg(F.expr(f"min({_POSITION_EXPR}) AS earliest"), F.count("*").alias("count"))
        .filter("count > 1")
    )


def _find_duplicate_lines(duplicates: DataFrame) -> DataFrame:
    """Return the distinct line numbers covered by later occurrences, per affected document."""
    lines = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    return (
        duplicates.filter(f"{_POSITION_EXPR} != earliest")
        .groupBy("document")
        .agg(F.sort_array(lines))
    )


def _remove_lines(text_column: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return let(F.split(text_column, "\n"), join_remaining_lines)

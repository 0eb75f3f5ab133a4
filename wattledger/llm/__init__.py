"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and the names of its input columns. Per-document operators add their
output columns to the input, replacing any with the same name. Operators that compare rows return
only the id and their output columns, so other input columns never cause conflicts.

Reused intermediate results are written to `spark.checkpoint.dir`, so losing an executor only
requires recomputing from the last checkpoint. Potentially skewed keys are counted first and
broadcast, or their rows are salted across many buckets.
"""

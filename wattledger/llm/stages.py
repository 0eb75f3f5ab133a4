"""Run checkpointed pipeline stages so an interrupted job resumes after the last completed one.

Each stage attempt writes to a new subdirectory and is committed once a checkpoint references it::

    1-language_id.json
    1-language_id-5f0c1e/part-00000.parquet

Nothing is overwritten or deleted, so partial output from an interrupted attempt is never read.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.dataset import get_parquet_path
from wattledger.sources.folders import Folder

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """A completed stage's name, input and output Parquet paths, and output row count."""

    stage: str
    source: str
    result: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageCheckpoint]:
    """Run named stages on `documents` in `data_dir`, each reading the previous stage's output.

    Stages with a checkpoint in `output_dir` are skipped. A checkpoint for a different input raises
    `FileExistsError` to avoid mixing runs. Use a new output directory after changing the documents
    or a stage's code.
    """
    run_folder = Folder(spark, output_dir.rstrip("/"))
    input_path = get_parquet_path(data_dir, "documents")
    checkpoints = []
    for stage_number, (name, stage) in enumerate(stages, 1):
        checkpoint_file = f"{stage_number}-{name}.json"
        if not run_folder.has(checkpoint_file):
            output_path = f"{run_folder.path}/{stage_number}-{name}-{uuid.uuid4().hex}"
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                output_path
            )
            new_checkpoint = StageCheckpoint(
                name, input_path, output_path, spark.read.parquet(output_path).count()
            )
            run_folder.publish_text(
                checkpoint_file, json.dumps(new_checkpoint._asdict())
            )
        checkpoint = StageCheckpoint(
            **json.loads(run_folder.read_text(checkpoint_file))
        )
        if checkpoint.source != input_path:
            raise FileExistsError(
                f"{run_folder.path}/{checkpoint_file} belongs to a run on {checkpoint.source}"
            )
        log.info("%s left %d rows in %s", name, checkpoint.rows, checkpoint.result)
        checkpoints.append(checkpoint)
        input_path = checkpoint.result
    return checkpoints

"""Tests for resuming a multi-stage pipeline after a failure."""

import pytest

from tests.llm.corpus import documents
from tests.rows import values
from tests.stops import run_with_injected_failures
from wattledger.llm.stages import run_stages
from wattledger.sources.dataset import get_parquet_path


@pytest.fixture
def data_dir(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, None), (3, ""), (3, "")])
    docs.write.parquet(get_parquet_path(f"{tmp_path}/data", "documents"))
    return f"{tmp_path}/data"


def filters(attempts: list[str], **conditions: str) -> list:
    """Build one filter stage per condition. Each appends its name to `attempts` when it runs."""

    def make_stage(name: str):
        def apply_filter(spark, docs, data_dir):
            attempts.append(name)
            return docs.filter(conditions[name])

        return name, apply_filter

    return [make_stage(name) for name in conditions]


def test_resume_reruns_only_uncommitted_stages(spark, data_dir, tmp_path):
    attempts, output_dir = [], f"{tmp_path}/run"
    stages = filters(
        attempts, present="text IS NOT NULL", filled="text != ''", none="false"
    )
    run_with_injected_failures(lambda: run_stages(spark, stages, data_dir, output_dir))
    checkpoints = run_stages(spark, stages, data_dir, f"{output_dir}/")
    assert attempts == ["present", "present", "filled", "none"]
    assert [checkpoint.rows for checkpoint in checkpoints] == [3, 1, 0]
    assert values(spark.read.parquet(checkpoints[1].result), "doc_id text") == [
        (1, "a")
    ]


def test_rejects_checkpoints_from_different_input(spark, data_dir, tmp_path):
    run_stages(spark, filters([], all="true", last="true"), data_dir, f"{tmp_path}/run")
    with pytest.raises(FileExistsError, match="2-last.json"):
        run_stages(
            spark, filters([], none="false", last="true"), data_dir, f"{tmp_path}/run"
        )
    with pytest.raises(FileExistsError, match="1-all.json"):
        run_stages(
            spark, filters([], all="true"), f"{tmp_path}/other", f"{tmp_path}/run"
        )

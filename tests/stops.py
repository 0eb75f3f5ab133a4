"""Helpers for injecting job failures before and after table commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def run_with_injected_failures(job: Callable[[], object]) -> None:
    """Retry a job until it succeeds, failing it once before and after each table's first commit."""
    original_publish = Folder.publish_text
    triggered_points = set()

    def fail_once(*failure_point: str) -> None:
        if failure_point not in triggered_points:
            triggered_points.add(failure_point)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def publish_with_failures(folder: Folder, name: str, text: str) -> None:
        fail_once(folder.path, "before")
        original_publish(folder, name, text)
        fail_once(folder.path, "after")

    with patch.object(Folder, "publish_text", publish_with_failures):
        while True:
            try:
                job()
                break
            except (RuntimeError, StreamingQueryException) as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
    assert triggered_points, "the job changed no table"


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[None]:
    """Stop the streaming query when the block exits."""
    try:
        yield
    finally:
        query.stop()

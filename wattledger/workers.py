"""Python worker setup for running this library's Arrow functions in a Spark session."""

import io
import uuid
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from zipfile import ZipFile

from pyspark.sql import SparkSession

from wattledger.sources.folders import Folder, get_shared_folder

# Lower than Spark's 64 MB default, as a worker needs many times its input text size in memory.
BATCH_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_application_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_application_ids:
        folder = get_shared_folder(spark)
        zip_name = f"{__package__}-{uuid.uuid4().hex}.zip"
        Folder(spark, folder).write_bytes(zip_name, _zip_library())
        sc.addPyFile(f"{folder}/{zip_name}")
        _prepared_application_ids.add(sc.applicationId)


@cache
def _zip_library() -> bytes:
    def add_python_files(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_python_files(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        add_python_files(files(__package__), __package__)
    return buffer.getvalue()

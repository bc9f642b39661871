"""Write and stream files directly from tasks, for formats that Spark has no writer for.

Each task attempt writes a uniquely named file and returns the name as a row. Spark commits the rows
of only one attempt per task, so the resulting table is an exact manifest of completed files.
Orphaned files from failed or speculative attempts are never read.
"""

import math
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from murmurlake.sources.storage import Folder

BUFFER_BYTES = 2**20
# Approximate maximum input size per task, which limits the work lost if a task fails.
TASK_BYTES = 128 * 2**20


def create_output_dir(output_dir: Folder) -> str:
    """Create the output directory and return its URI for tasks to use. Fail if it already exists."""
    if output_dir.exists():
        raise FileExistsError(f"{output_dir.path} already exists")
    output_dir.create()
    return output_dir.uri


class TaskFile:
    """A task attempt's output file, created on first write. File names sort in partition order."""

    def __init__(self, output_uri: str, suffix: str):
        self.name = (
            f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{suffix}"
        )
        self._uri = f"{output_uri}/{self.name}"
        self._stream: pa.NativeFile | None = None

    def write(self, data: bytes) -> int:
        if self._stream is None:
            filesystem, path = _resolve_filesystem(self._uri)
            self._stream = filesystem.open_output_stream(path, None, BUFFER_BYTES)
        return self._stream.write(data)

    def __enter__(self) -> "TaskFile":
        return self

    def __exit__(self, *error) -> None:
        if self._stream is not None:
            self._stream.close()


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def estimate_read_tasks(spark: SparkSession, size: int) -> int:
    """Estimate the number of tasks needed to read `size` bytes.

    Spark would otherwise size tasks by the manifest rows rather than the data they reference.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size / TASK_BYTES),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme = urlsplit(uri).scheme
    location = uri.removeprefix(f"{scheme}:")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)

"""Helpers for Hadoop-compatible file systems, and scratch space for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A row group is the smallest unit a task can read. Posts are small but expensive to parse and
# score, so row groups are limited to about 10 MB to parallelize even modest batches.
ROWS_PER_GROUP = 65_536

# Attempting dictionary encoding on these mostly unique columns takes over a third of write time.
_HIGH_CARDINALITY_COLUMNS = (
    *(
        "event_id",
        "author_id",
        "timestamp",
        "text",
        "ingested_at",
        "offset",
        "kafka_timestamp",
    ),
    *("message_id", "received_at", "payload", "value", "uri"),
)
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": ROWS_PER_GROUP,
    **{
        f"parquet.enable.dictionary#{column}": False
        for column in _HIGH_CARDINALITY_COLUMNS
    },
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


@dataclass(frozen=True)
class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def values_of(self, column: str) -> list[str]:
        """List the partition values of the immediate `column=value` subfolders."""
        statuses = self._files.globStatus((self / f"{column}=*")._location) or ()
        return [status.getPath().getName().partition("=")[2] for status in statuses]

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create((self / name)._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read the text file `name`, initializing it with `default_factory()` if it is missing."""
        if not (self / name).exists():
            temp_name = f"_{name}.{uuid.uuid4().hex}"
            self.write_text(temp_name, default_factory())
            (self / temp_name).move_to(self / name)
        return self.read_text(name)

    def new_child(self, prefix: str) -> "WorkFolder":
        """Create a uniquely named subfolder."""
        child = WorkFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child.create()
        return child


class WorkFolder(Folder):
    """A folder that this run created with `Folder.new_child`. Only these folders can be deleted."""

    def discard(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession) -> WorkFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="murmurlake-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    folder = Folder(spark, base_dir).new_child("murmurlake")
    folder.discard_at_exit()
    return folder


def write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    **measures: Column,
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the row count (`rows`) and observed `measures`."""
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **measures}.items()
    ]
    writer = rows.observe(observation, *aggregates).write.partitionBy(*partition_by)
    writer.options(**PARQUET_OPTIONS).parquet(folder.path)
    return observation.get


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and stored size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def select(self, *expressions: str) -> "Sized":
        return Sized(self.frame.selectExpr(*expressions), self.rows, self.bytes)


@dataclass(frozen=True)
class Saved(Sized):
    """An intermediate result materialized in shared storage, with its write metrics.

    The files are deleted on application exit or, if used as a context manager, when the block ends.
    """

    folder: WorkFolder
    measures: Mapping[str, Any]

    def __enter__(self) -> "Saved":
        return self

    def __exit__(self, *error) -> None:
        self.folder.discard()


def save(
    rows: DataFrame, partition_by: Sequence[str] = (), **measures: Column
) -> Saved:
    """Materialize a DataFrame and truncate its lineage. The result survives executor loss."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    metrics = write_parquet(rows, folder / "rows", partition_by, **measures)
    saved_df = spark.read.schema(rows.schema).parquet((folder / "rows").path)
    return Saved(saved_df, metrics["rows"], folder.size(), folder, metrics)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, readable without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )

"""Lake tables written by the jobs, and read-only external tables."""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from murmurlake.schemas import LONG, record
from murmurlake.sources.storage import (
    PARQUET_OPTIONS,
    Folder,
    create_literal_df,
    write_parquet,
)
from murmurlake.sources.versions import Batch, Commit, PendingVersion, VersionLog

# Checkpoint file that stores a stream's starting position.
_START_POSITION_FILE = "start-position"
# Metadata log folder in which Spark's file sink records its committed files.
_SINK_METADATA_DIR = "_spark_metadata"
_VERSION_PATH_PATTERN = r".*/version=(\d+)/commit_type=(\w+)/"

# Operations that add rows without replacing existing data.
ADDITIVE_COMMIT_TYPES = ("append", "merge")


def file_version() -> Column:
    """Return the version that wrote each row. Rows must stream directly from a versioned table."""
    return F.regexp_extract("_metadata.file_path", _VERSION_PATH_PATTERN, 1).cast(
        "long"
    )


class VersionedTable:
    """A Parquet table with history, time travel and idempotent writes.

    Files are stored under `version=N/commit_type=...`. Batch reads list every live version and
    streaming reads list all versions, so this suits tables with up to a few hundred commits.
    Long-running streams should write to an `OpenTable`.

    `partitions` defines the derived columns that each version is partitioned by.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partitions: Mapping[str, Column] | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.partitions = dict(partitions or {})
        self.versions = VersionLog(folder)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at a version (default: latest). Later commits do not affect it."""
        commit = self.versions.resolve(version)
        return self.read_files(commit.live if commit else []).drop("version")

    def read_files(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows written by the given versions, with a `version` column."""
        schema = record(self.schema, version=LONG)
        if not versions:
            return create_literal_df(self.spark, [], schema).withColumns(
                self.partitions
            )
        paths = [
            (self.versions.folder_of(version) / "commit_type=*").path
            for version in versions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).drop("commit_type")

    def read_stream(
        self,
        checkpoint: Folder,
        options: Mapping[str, str],
        skip_existing: bool = False,
    ) -> DataFrame:
        """Stream the initial snapshot (unless `skip_existing`), then every append and merge.

        The snapshot is taken when the stream first starts. Later overwrites and compactions are
        skipped without opening their files.
        """

        def get_current_version() -> str:
            latest = self.versions.latest()
            return str(latest.version if latest else -1)

        start_version = int(
            checkpoint.remember(_START_POSITION_FILE, get_current_version)
        )
        operation = F.regexp_extract("_metadata.file_path", _VERSION_PATH_PATTERN, 2)
        predicate = (file_version() > start_version) & operation.isin(
            *ADDITIVE_COMMIT_TYPES
        )
        if start_version >= 0 and not skip_existing:
            for first, last in self.versions.commit(start_version).live_runs:
                predicate |= file_version().between(first, last)
        return self.stream_files("*", **options).filter(predicate)

    def stream_files(self, *operations: str, **options: str) -> DataFrame:
        """Stream all existing and future rows written by the given operations."""
        path_glob = (
            self.versions.folder_of("*") / f"commit_type={{{','.join(operations)}}}"
        )
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(path_glob.path, recursiveFileLookup=True)

    def append(self, df: DataFrame, batch: Batch | None = None) -> Commit | None:
        """Append rows as a new version. No-op for empty input or an already committed batch."""
        return self._add(df, "append", batch)

    def merge(self, df: DataFrame, batch: Batch | None = None) -> Commit | None:
        """Like `append`, for rows that depend on the table's state. Fails on concurrent commits."""
        return self._add(df, "merge", batch)

    def append_in_parts(
        self, df: DataFrame, partition_expr: Column, at_least: Iterable = ()
    ) -> Iterator[Commit]:
        """Append one version per value of `partition_expr`, in ascending order.

        The expression must be a low-cardinality date or number. All partitions are staged in one
        pass, and each is committed when the iterator reaches it. Values in `at_least` get a
        version even if they have no rows.
        """
        staging_draft = self.versions.draft()
        staging_dir = staging_draft / "rows"
        df = self._stored_columns(df, partition_expr.alias("part"))
        write_parquet(df, staging_dir, ["part", *self.partitions])
        counts = (
            self.spark.read.schema(df.schema)
            .parquet(staging_dir.path)
            .groupBy("part")
            .count()
        )
        rows_per_partition = dict.fromkeys(at_least, 0) | dict(counts.collect())
        for partition_value, row_count in sorted(rows_per_partition.items()):
            draft = self.versions.draft()
            data_dir = draft / "commit_type=append"
            if row_count:
                (staging_dir / f"part={partition_value}").move_to(data_dir)
            else:
                write_parquet(create_literal_df(self.spark, [], self.schema), data_dir)
            yield self.versions.publish(
                draft, "append", row_count, label=str(partition_value)
            )
        staging_draft.discard()

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, label: str | None = None
    ) -> Commit:
        """Replace the table's contents. Earlier versions remain available through time travel."""
        draft, row_count = self._write(df, "overwrite")
        return self.versions.publish(
            draft, "overwrite", row_count, batch=batch, label=label
        )

    def erase_all_but(self, df: DataFrame) -> Commit:
        """Overwrite the table and disable time travel to all earlier versions."""
        draft, row_count = self._write(df, "overwrite")
        return self.versions.publish(draft, "erase", row_count)

    def rewrite(self, df: DataFrame, replaces: Sequence[Commit]) -> Commit:
        """Replace the files of the given commits, preserving concurrent appends."""
        draft, row_count = self._write(df, "rewrite")
        expected_count = sum(commit.rows_added for commit in replaces)
        if row_count != expected_count:
            draft.discard()
            raise ValueError(
                f"The rewrite has {row_count} rows, but it replaces {expected_count}"
            )
        return self.versions.publish(draft, "rewrite", row_count, replaces=replaces)

    def generation(self) -> int:
        """Return a counter that increments each time the table is overwritten."""
        latest = self.versions.latest()
        return latest.generation if latest else 0

    def live_commits(self) -> list[Commit]:
        """Return the commits whose files make up the current snapshot, oldest first."""
        latest = self.versions.latest()
        return (
            [self.versions.commit(version) for version in latest.live] if latest else []
        )

    def _add(self, df: DataFrame, operation: str, batch: Batch | None) -> Commit | None:
        if self.versions.holds(batch):
            return None
        draft, row_count = self._write(df, operation)
        if not row_count:
            draft.discard()
            return None
        return self.versions.publish(draft, operation, row_count, batch=batch)

    def _write(self, df: DataFrame, operation: str) -> tuple[PendingVersion, int]:
        draft = self.versions.draft()
        data_dir = draft / f"commit_type={operation}"
        return (
            draft,
            write_parquet(self._stored_columns(df), data_dir, [*self.partitions])[
                "rows"
            ],
        )

    def _stored_columns(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        partition_columns = (expr.alias(name) for name, expr in self.partitions.items())
        return df.select(*self.schema.names, *extra_columns, *partition_columns)


@dataclass(frozen=True)
class ExternalTable:
    """A read-only file, folder or table in any Spark format."""

    folder: Folder
    schema: StructType
    format: str = "parquet"

    def read(self, version: int | None = None) -> DataFrame:
        reader = self.folder.spark.read.format(self.format)
        if self.format == "delta":
            options = {} if version is None else {"versionAsOf": version}
            return (
                reader.options(**options)
                .load(self.folder.path)
                .select(*self.schema.names)
            )
        if version is not None:
            raise ValueError(f"Plain {self.format} files have no versions")
        return reader.schema(self.schema).load(self.folder.path)

    def generation(self) -> int:
        """Return 0, since external tables are assumed to be append-only."""
        return 0

    def read_stream(
        self,
        checkpoint: Folder,
        options: Mapping[str, str],
        skip_existing: bool = False,
    ) -> DataFrame:
        """Stream existing rows (unless `skip_existing`) and rows added after the first start."""
        reader = self.folder.spark.readStream.format(self.format).options(**options)
        if self.format == "delta":
            delta_options = {"startingVersion": "latest"} if skip_existing else {}
            return (
                reader.options(**delta_options)
                .load(self.folder.path)
                .select(*self.schema.names)
            )
        stream_df = reader.schema(self.schema).load(self._stream_path())
        if not skip_existing:
            return stream_df
        start = int(
            checkpoint.remember(
                _START_POSITION_FILE, lambda: str(time.time_ns() // 1000)
            )
        )
        return stream_df.filter(
            F.unix_micros("_metadata.file_modification_time") >= start
        )

    def _stream_path(self) -> str:
        if (self.folder / _SINK_METADATA_DIR).exists():
            return self.folder.path
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        parent, separator, name = self.folder.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{name}}}"


class OpenTable(ExternalTable):
    """An open-format table that a single stream appends to through Spark's native sink.

    The sink logs the files of each batch, so retries create no duplicates, and Spark's batch and
    streaming readers discover files from that log without listing the folder.
    """

    def read(self, version: int | None = None) -> DataFrame:
        if version is None and not self.folder.exists():
            return create_literal_df(self.folder.spark, [], self.schema)
        return super().read(version)

    def sink(self, df: DataFrame, checkpoint: Folder) -> DataStreamWriter:
        if (self.folder / _SINK_METADATA_DIR).exists() and not (
            checkpoint / "metadata"
        ).exists():
            # The sink would treat the new stream's first batches as committed and skip them.
            raise FileExistsError(
                f"{self.folder.path} was written from another checkpoint"
            )
        writer = df.select(*self.schema.names).writeStream.format(self.format)
        return writer.options(**PARQUET_OPTIONS, path=self.folder.path)

    def _stream_path(self) -> str:
        self.folder.create()
        return self.folder.path


# The table types that jobs can append to.
LakeTable = OpenTable | VersionedTable

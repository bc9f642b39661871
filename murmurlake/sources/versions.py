"""A commit log that tracks numbered versions of a folder's contents.

Spark stages each version in a hidden draft folder, which is committed by renaming it to
`version=N`. Readers therefore never see a partial version, even if a job fails mid-write.
Committed files are never modified or deleted. The file system must support atomic folder renames.

Each version is created by one of five operations:

- `append` adds rows regardless of the table's contents (a blind append).
- `merge` adds rows that depend on the table's current contents.
- `overwrite` replaces all rows.
- `erase` replaces all rows and disables time travel to earlier versions.
- `rewrite` replaces some versions' files without changing the table's data.
"""

import json
import time
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmurlake.schemas import LONG, STRING, record
from murmurlake.session import configure_listing_parallelism
from murmurlake.sources.storage import Folder, WorkFolder, create_literal_df

_COMMIT_FILE = "commit.json"
_REPLACING_OPERATIONS = ("overwrite", "erase")
_HISTORY_SCHEMA = record(
    version=LONG,
    operation=STRING,
    label=STRING,
    rows_added=LONG,
    rows_total=LONG,
    time_us=LONG,
)


class VersionNotFoundError(LookupError):
    """The requested version has not been committed or has been erased."""


class WriteConflictError(RuntimeError):
    """The write conflicted with a concurrent commit, and none of its data became visible."""


class Batch(NamedTuple):
    """Identifies a write so that retries are no-ops. Batch numbers must increase per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """Metadata for one version. Readers and writers only need the latest commit."""

    version: int
    operation: str
    label: str | None
    rows_added: int
    rows_total: int
    time_us: int
    # Number of overwrites up to and including this version.
    generation: int
    # Inclusive [first, last] ranges of the versions whose files make up this snapshot.
    live_runs: list[list[int]]
    # Each writer's latest batch `number` and the `version` it committed.
    writers: dict[str, dict[str, int]]
    # The version of the most recent `erase` operation.
    oldest_readable: int = 0

    @property
    def live(self) -> list[int]:
        return [
            version
            for first, last in self.live_runs
            for version in range(first, last + 1)
        ]

    def successor(
        self,
        operation: str,
        row_count: int,
        batch: Batch | None,
        label: str | None,
        replaces: Collection["Commit"],
    ) -> "Commit":
        replaced = {commit.version for commit in replaces}
        if not replaced <= set(self.live):
            raise WriteConflictError(
                "Another writer has replaced the versions to be rewritten"
            )
        retained, retained_row_count = [], 0
        if operation not in _REPLACING_OPERATIONS:
            retained = [
                live_version
                for live_version in self.live
                if live_version not in replaced
            ]
            retained_row_count = self.rows_total - sum(
                commit.rows_added for commit in replaces
            )
        version = self.version + 1
        writer_entry = (
            {batch.writer: {"number": batch.number, "version": version}}
            if batch
            else {}
        )
        return Commit(
            version=version,
            operation=operation,
            label=label,
            rows_added=row_count,
            rows_total=retained_row_count + row_count,
            time_us=max(time.time_ns() // 1000, self.time_us),
            generation=self.generation + (operation in _REPLACING_OPERATIONS),
            live_runs=_group_consecutive_ranges(
                [*retained, version] if row_count else retained
            ),
            writers=self.writers | writer_entry,
            oldest_readable=version if operation == "erase" else self.oldest_readable,
        )


@dataclass(frozen=True)
class PendingVersion(WorkFolder):
    """An uncommitted draft version. `begun_after` is the latest version when it was created."""

    begun_after: int


_EMPTY_COMMIT = Commit(-1, "create", None, 0, 0, 0, 0, [], {})


class VersionLog:
    """The commit log of a versioned folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._newest: Commit | None = None
        configure_listing_parallelism(folder.spark)

    def folder_of(self, version: int | str) -> Folder:
        return self.folder / f"version={version}"

    def latest(self) -> Commit | None:
        """Return the latest commit. Lists the folder once, then only checks for newer versions."""
        if self._newest is None:
            versions = [int(version) for version in self.folder.values_of("version")]
            if not versions:
                return None
            self._newest = self.commit(max(versions))
        while self.folder_of(self._newest.version + 1).exists():
            self._newest = self.commit(self._newest.version + 1)
        return self._newest

    def commit(self, version: int) -> Commit:
        folder = self.folder_of(version)
        if not folder.exists():
            raise VersionNotFoundError(f"{self.folder.path} has no version {version}")
        return Commit(**json.loads(folder.read_text(_COMMIT_FILE)))

    def resolve(self, version: int | None) -> Commit | None:
        """Return the commit for `version`, or the latest commit if `version` is None."""
        if version is None:
            return self.latest()
        commit = self.commit(version)
        if version < self.latest().oldest_readable:
            raise VersionNotFoundError(
                f"Version {version} of {self.folder.path} was erased"
            )
        return commit

    def last_number(self, writer_id: str) -> int:
        """Return a writer's latest committed batch number, or -1 if it has no commits."""
        writer_state = (self.latest() or _EMPTY_COMMIT).writers.get(writer_id)
        return writer_state["number"] if writer_state else -1

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.last_number(batch.writer) >= batch.number

    def last_by(self, writer_id: str) -> Commit | None:
        """Return the latest commit made by the given writer, if any."""
        writer_state = (self.latest() or _EMPTY_COMMIT).writers.get(writer_id)
        return self.commit(writer_state["version"]) if writer_state else None

    def draft(self) -> PendingVersion:
        folder = (self.folder / "_drafts").new_child("_draft")
        return PendingVersion(
            folder.spark, folder.path, (self.latest() or _EMPTY_COMMIT).version
        )

    def publish(
        self,
        draft: PendingVersion,
        operation: str,
        row_count: int,
        *,
        batch: Batch | None = None,
        label: str | None = None,
        replaces: Collection[Commit] = (),
    ) -> Commit:
        """Commit a draft as the next version, using optimistic concurrency control.

        After a concurrent commit, an append or rewrite is retried on top of the latest version.
        A merge, overwrite or erase fails, since it could duplicate or lose the other writer's rows.
        """
        while True:
            previous = self.latest() or _EMPTY_COMMIT
            is_stale = previous.version != draft.begun_after
            if is_stale and (
                operation in ("merge", *_REPLACING_OPERATIONS) or self.holds(batch)
            ):
                raise WriteConflictError(
                    f"{self.folder.path} was changed during this {operation}"
                )
            commit = previous.successor(operation, row_count, batch, label, replaces)
            target_dir = self.folder_of(commit.version)
            draft.write_text(_COMMIT_FILE, json.dumps(asdict(commit)))
            draft.move_to(target_dir)
            # If the target already exists, the rename nests the draft inside it, still hidden.
            nested_draft = target_dir / draft.name
            if not nested_draft.exists():
                self._newest = commit
                return commit
            nested_draft.move_to(draft)

    def history(self) -> DataFrame:
        """Return one row per version with its operation, label, row counts and commit timestamp."""
        spark = self.folder.spark
        if self.latest() is None:
            df = create_literal_df(spark, [], _HISTORY_SCHEMA)
        else:
            df = spark.read.schema(_HISTORY_SCHEMA).json(
                (self.folder_of("*") / _COMMIT_FILE).path
            )
        return df.withColumn("committed_at", F.timestamp_micros("time_us")).drop(
            "time_us"
        )


def _group_consecutive_ranges(sorted_versions: Iterable[int]) -> list[list[int]]:
    ranges: list[list[int]] = []
    for version in sorted_versions:
        if ranges and ranges[-1][1] == version - 1:
            ranges[-1][1] = version
        else:
            ranges.append([version, version])
    return ranges

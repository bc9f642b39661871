"""Gold layer storage. Each refresh publishes all marts atomically as one version."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmurlake.operators.marts import MARTS, mart_schema, roll_up
from murmurlake.schemas import LONG, record
from murmurlake.sources.storage import Folder, create_literal_df, write_parquet
from murmurlake.sources.versions import Batch, Commit, PendingVersion, VersionLog


@dataclass(frozen=True)
class PendingRefresh:
    """An uncommitted refresh: its staged counts and the base commit they apply to, if any."""

    draft: PendingVersion
    counts: DataFrame
    posts: int
    is_empty: bool
    onto: Commit | None


class GoldStore:
    """Stores marts under `version=N/<mart>`. A commit's row counts refer to the posts it covers.

    If `open_format` is set, the latest marts are also exported to `<mart>` for readers that only
    support that format. If `dated` is set, each mart row includes the first and last week that
    contributed to it.
    """

    def __init__(
        self,
        folder: Folder,
        mart_names: Sequence[str] = tuple(MARTS),
        open_format: str | None = None,
        dated: bool = False,
    ):
        self.spark = folder.spark
        self.names = list(mart_names)
        self.versions = VersionLog(folder)
        self._open_format = open_format
        self._dated = dated

    def with_weeks(self) -> "GoldStore":
        return GoldStore(
            self.versions.folder, self.names, self._open_format, dated=True
        )

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read all marts at a version (default: latest). They are empty until the first refresh."""
        commit = self.versions.resolve(version)
        return {name: self._mart(name, commit) for name in self.names}

    def read_every_version(self, name: str) -> DataFrame:
        """Read every snapshot of a mart, with a `version` column identifying each one."""
        schema = record(self._schema(name), version=LONG)
        if self.versions.latest() is None:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.versions.folder.path
        )
        return reader.parquet((self.versions.folder_of("*") / name).path)

    def counts(self, commit: Commit) -> DataFrame:
        """Read the base counts that a version was built from."""
        return self.spark.read.parquet(
            (self.versions.folder_of(commit.version) / "counts").path
        )

    def overwrite(self, counts_df: DataFrame, label: str | None = None) -> Commit:
        """Replace all marts with rollups of the given counts."""
        return self.finish(self.begin(counts_df), label=label)

    def add(
        self,
        counts_df: DataFrame,
        base_commit: Commit | None,
        batch: Batch | None = None,
        label: str | None = None,
    ) -> Commit | None:
        """Apply signed count deltas to the marts at `base_commit`. No-op if all deltas are 0."""
        refresh = self.begin(counts_df, base_commit)
        if refresh.is_empty:
            refresh.draft.discard()
            return None
        return self.finish(refresh, batch, label)

    def begin(
        self, counts_df: DataFrame, base_commit: Commit | None = None
    ) -> PendingRefresh:
        """Stage the counts in a draft version, so that posts are read only once for all marts."""
        draft = self.versions.draft()
        measures = {
            "posts": F.sum("post_count"),
            "changes": F.count_if(F.col("post_count") != 0),
        }
        metrics = write_parquet(counts_df, draft / "counts", **measures)
        df = self.spark.read.schema(counts_df.schema).parquet((draft / "counts").path)
        return PendingRefresh(
            draft, df, metrics["posts"] or 0, not metrics["changes"], base_commit
        )

    def write_mart(self, refresh: PendingRefresh, name: str) -> None:
        """Write one mart to the draft version, which is not yet visible to readers."""
        counts_df = refresh.counts.select(*self._schema(name).names)
        if refresh.onto:
            counts_df = counts_df.unionByName(self._mart(name, refresh.onto))
        roll_up(counts_df, name).filter("post_count > 0").write.parquet(
            (refresh.draft / name).path
        )

    def finish(
        self,
        refresh: PendingRefresh,
        batch: Batch | None = None,
        label: str | None = None,
    ) -> Commit:
        """Write all marts and publish them atomically."""
        self._for_each_mart(partial(self.write_mart, refresh))
        total = refresh.posts + (refresh.onto.rows_total if refresh.onto else 0)
        commit = self.versions.publish(
            refresh.draft, "overwrite", total, batch=batch, label=label
        )
        self.update_open_marts()
        return commit

    def update_open_marts(self) -> None:
        """Export the latest marts to their fixed paths, moving previous exports to `_swapped`."""
        if not self._open_format:
            return
        latest = self.versions.latest()
        swap_dir = (self.versions.folder / "_swapped").new_child("marts")

        def export_mart(name: str) -> None:
            mart_df = self._mart(name, latest).select(*mart_schema(name).names)
            mart_df.write.format(self._open_format).save(
                (swap_dir / f"new-{name}").path
            )
            if (target_dir := self.versions.folder / name).exists():
                target_dir.move_to(swap_dir / name)
            (swap_dir / f"new-{name}").move_to(target_dir)

        self._for_each_mart(export_mart)

    def _for_each_mart(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` for each mart. Marts are small, so the writes run concurrently."""
        with ThreadPoolExecutor(len(self.names)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn), name)
                for name in self.names
            ]
        for future in futures:
            future.result()

    def _schema(self, name: str) -> StructType:
        return mart_schema(name, self._dated)

    def _mart(self, name: str, commit: Commit | None) -> DataFrame:
        if commit is None:
            return create_literal_df(self.spark, [], self._schema(name))
        folder = self.versions.folder_of(commit.version) / name
        return self.spark.read.schema(self._schema(name)).parquet(folder.path)

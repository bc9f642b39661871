"""A copy-on-write table that is updated by rewriting only the affected partitions.

This works like Spark's dynamic partition overwrite, except that new partitions are written
alongside the old ones and committed atomically. A crash leaves the table unchanged, and no files
are deleted.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmurlake.sources.storage import Folder, save, create_literal_df, write_parquet
from murmurlake.sources.versions import Batch, Commit, VersionLog

# Per-version manifest that maps each partition to the version that last wrote it.
_PARTITION_MANIFEST_FILE = "partitions.json"


class PartitionedTable:
    """A versioned table that merges changes at the partition level.

    `partition` must be a non-null number derived from the row's key, such as a hash bucket.
    """

    def __init__(self, folder: Folder, schema: StructType, partition: Column):
        self.schema = schema
        self.versions = VersionLog(folder)
        self._spark = folder.spark
        self._partition = partition

    def read(self) -> DataFrame:
        """Read the current snapshot directly from the latest folder of each partition."""
        return self._read(self._holders())

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None,
    ) -> Commit | None:
        """Rewrite affected partitions, applying `merge_fn` to their existing rows plus the changes.

        No-op if there are no changes or the batch has already been committed.
        """
        if self.versions.holds(batch):
            return None
        changes_df = changes_df.select(*self.schema.names)
        with save(changes_df, touched=F.collect_set(self._partition)) as staged_changes:
            affected = [str(part) for part in staged_changes.measures["touched"]]
            if not affected:
                return None
            draft, manifest = self.versions.draft(), self._holders()
            current_df = self._read(
                {part: manifest[part] for part in affected if part in manifest}
            )
            merged_df = merge_fn(current_df.union(staged_changes.frame)).select(
                *self.schema.names
            )
            merged_df = merged_df.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
            row_count = write_parquet(merged_df, draft / "rows", ["part"])["rows"]
        manifest |= dict.fromkeys(affected, draft.begun_after + 1)
        draft.write_text(_PARTITION_MANIFEST_FILE, json.dumps(manifest))
        return self.versions.publish(draft, "overwrite", row_count, batch=batch)

    def _holders(self) -> dict[str, int]:
        latest = self.versions.latest()
        if latest is None:
            return {}
        return json.loads(
            self.versions.folder_of(latest.version).read_text(_PARTITION_MANIFEST_FILE)
        )

    def _read(self, manifest: Mapping[str, int]) -> DataFrame:
        if not manifest:
            return create_literal_df(self._spark, [], self.schema)
        dirs = (
            self.versions.folder_of(manifest[part]) / f"rows/part={part}"
            for part in manifest
        )
        return self._spark.read.schema(self.schema).parquet(
            *(part_dir.path for part_dir in dirs)
        )

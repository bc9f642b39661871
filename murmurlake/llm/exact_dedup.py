"""Exact deduplication against a persistent digest index.

The index is a Parquet table, bucketed and sorted by SHA-256. Each batch shuffles only its own
digests, finds new ones with a sort-merge anti-join that does not shuffle the index, and appends
them. Texts are hashed map-side and never shuffled.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts form one group. Within a batch, the text with the most code points is kept, with ties broken
by smallest id (nulls last). A text from an earlier batch always takes precedence.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.corpus import (
    KEY_TYPE,
    WHITE_SPACE,
    select_keyed_texts,
    read_corpus_table,
    document_sort_key,
    materialize,
    select_kept_documents,
)
from murmurlake.llm.groups import SaltedGroups
from murmurlake.sources.storage import Folder, create_scratch_folder


def compute_text_digests(documents: DataFrame) -> DataFrame:
    """Return each row's `key`, the `digest` of its normalised text, and its original `length`."""
    normalised = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, F.col("text")
    )
    return select_keyed_texts(documents).select(
        "key",
        F.unhex(F.sha2(normalised, 256)).alias("digest"),
        F.length("text").alias("length"),
    )


class DigestIndex:
    """A digest index stored at `path` and created on first use. Supports one writer at a time.

    `buckets` is fixed at creation and defaults to the session's number of shuffle partitions.
    Allow one bucket per few million documents at the index's maximum expected size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = Folder(spark, path)
        digests_dir = index_dir / "digests"
        digests_dir.create()
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(
            index_dir.remember("buckets", lambda: str(requested_buckets))
        )
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(digests_dir.uri.encode()).hexdigest()[:32]}"
        )
        location = digests_dir.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keeper {KEY_TYPE}) "
            "USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *error) -> None:
        """Drop the table from the catalog. Data files are retained, so results remain readable."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return one row per `digest`, with the canonical document's key as `keeper`."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the new index entries for a batch produced by `compute_text_digests`."""
        sort_key = F.struct(-F.col("length"), document_sort_key(F.col("key")))
        canonical_entries = digests.groupBy("digest").agg(
            F.min_by("key", sort_key).alias("keeper")
        )
        return self._lacking(canonical_entries)

    def add(self, digests: DataFrame) -> None:
        """Append new digests. Idempotent: rerunning a completed or failed batch adds no duplicates."""
        self.unseen(digests).write.insertInto(self._table)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy at `path` with one sorted file per bucket, leaving this index unchanged.

        Every batch adds a file to each bucket, so switch to a compacted copy periodically, and
        increase `buckets` if they have grown too large. A failed compaction is safe to retry.
        """
        target_index = DigestIndex(self._spark, path, buckets or self.buckets)
        target_index._lacking(self.entries()).write.insertInto(target_index._table)
        return target_index

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Annotate already indexed rows with `keeper`, `kept` and their `group_size` in `digests`.

        All rows with the same id and text as the canonical document are marked as kept.
        """
        groups = SaltedGroups(digests, "digest", F.col("key"))
        sizes = groups.totals(group_size=F.count("*")).repartition(
            self.buckets, "digest"
        )
        resolved = groups.join(sizes.join(self.entries().hint("merge"), "digest"))
        return resolved.withColumn("kept", F.col("key") == F.col("keeper"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return one row per canonical document in it, preserving all columns."""
        with materialize(compute_text_digests(documents)) as digests:
            self.add(digests.frame)
            return select_kept_documents(documents, self.resolve(digests.frame))

    def _lacking(self, entries: DataFrame) -> DataFrame:
        repartitioned = entries.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", "left_anti")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and duplicate group size for each document.

    The table is indexed in two batches, longer texts first. Since longer texts take precedence
    anyway, this gives the same result as a single batch, with two smaller shuffles.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    digests = materialize(compute_text_digests(documents), mean_length=F.avg("length"))
    is_long = F.col("length") > (digests.measures["mean_length"] or 0)
    with DigestIndex(spark, create_scratch_folder(spark).path) as index:
        index.add(digests.frame.filter(is_long))
        index.add(digests.frame.filter(~is_long))
        resolved = index.resolve(digests.frame)
    return resolved.select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Shared helpers for corpus operators: reading tables, building keys and joining to documents.

A document is a row with an integer `doc_id` and a `text`. Operators project these two columns to
internal names, so additional columns cannot cause name collisions. Each row is identified by a
composite *key* of its id and text hash. This distinguishes rows with null or duplicate ids, while
rows with the same id and text always get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.session import configured
from murmurlake.sources.storage import Saved, Sized, save

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Broadcast a table only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_text(documents: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(documents["text"], F.lit(""))


def document_key(documents: DataFrame) -> Column:
    doc_id = documents["doc_id"].cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(document_text(documents)).alias("text_hash")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's `key` and `text`, treating null text as empty."""
    return documents.select(
        document_key(documents).alias("key"), document_text(documents).alias("text")
    )


def document_sort_key(key: Column) -> Column:
    """Return a sort expression that orders keys by ascending id, with nulls last."""
    return F.struct(key["doc_id"].isNull().alias("anonymous"), key.alias("key"))


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a deterministic holdout fold from the CRC-32 of the id string. Null ids get fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % num_folds


def materialize(rows: DataFrame, **measures: Column) -> Saved:
    """Write an intermediate table to shared storage and clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(rows.sparkSession, cleanup_conf):
        return save(rows, **measures)


def broadcast_if_small(table: Sized) -> DataFrame:
    """Add a broadcast hint if the table is within the size limits, to avoid shuffling documents."""
    can_broadcast = (
        table.rows <= MAX_BROADCAST_ROWS and table.bytes <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(table.frame) if can_broadcast else table.frame


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against `rejected` on `key`, preserving all document columns."""
    keys = broadcast_if_small(materialize(rejected.select("key").distinct()))
    return documents.join(keys, document_key(documents) == keys["key"], "left_anti")


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one document per key marked `kept`. `keep_flags` must have one row per input row.

    Only rows with a duplicated kept key are shuffled for deduplication.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    rejected_or_duplicate = materialize(
        key_stats.filter("NOT kept OR n > 1"), repeated=F.count_if("kept")
    )
    keys = broadcast_if_small(rejected_or_duplicate)
    join_condition = document_key(documents) == keys["key"]
    unique_documents = documents.join(keys, join_condition, "left_anti")
    if not rejected_or_duplicate.measures["repeated"]:
        return unique_documents
    duplicates = documents.join(keys, join_condition & keys["kept"], "left_semi")
    keyed_rows = duplicates.select(
        document_key(duplicates).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_documents.union(deduplicated.select("row.*"))

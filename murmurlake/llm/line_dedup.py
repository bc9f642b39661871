"""Corpus-wide deduplication of repeated line sequences.

Each sliding window of three lines is hashed. The first occurrence of a window, ordered by document
ID and then position, is kept. Lines covered by later occurrences are merged into spans and removed.
Duplicate detection shuffles only hashes and positions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.arrays import (
    let,
    merge_overlapping_spans,
    empty_spans,
    sliding,
    total_span_length,
)
from murmurlake.llm.corpus import (
    WHITE_SPACE,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    read_corpus_table,
    document_sort_key,
    materialize,
)
from murmurlake.llm.groups import SaltedGroups
from murmurlake.sources.storage import Saved


def find_repeated_line_spans(documents: DataFrame, window_lines: int = 3) -> Saved:
    """Return the `key` and zero-based duplicate line `spans` of each document with duplicates."""
    with materialize(_build_line_windows(documents, window_lines)) as windows:
        position = F.struct(document_sort_key(F.col("key")).alias("owner"), "first")
        groups = SaltedGroups(windows.frame, "digest", position)
        totals = groups.totals(origin=F.min(position), occurrences=F.count("*"))
        duplicates = groups.join(totals.filter("occurrences > 1")).filter(
            position != F.col("origin")
        )
        spans = merge_overlapping_spans(F.collect_set(F.struct("first", "last")))
        return materialize(duplicates.groupBy("key").agg(spans.alias("spans")))


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line spans from `text` and add `n_lines`, `n_removed` and `removed_spans`.

    Lines are split on line feeds and trimmed for comparison. Blank lines are excluded from windows
    and removed only when they fall inside a duplicate one. Documents shorter than a window are
    unchanged. Null text stays null; both null and empty text have zero lines. Rows are never
    dropped, even if all their lines are removed. Null IDs sort last. Rows with the same ID and text
    count as one document. Other columns pass through unless they collide with an output column.
    """
    keyed = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("row")
    )
    text = F.col("row.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    spans = F.coalesce("spans", empty_spans())
    duplicate_spans = find_repeated_line_spans(documents, window_lines)
    joined = keyed.join(broadcast_if_small(duplicate_spans), "key", "left")
    outputs = {
        "text": F.when(F.size(spans) > 0, _text_outside_spans(lines, spans)).otherwise(
            text
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_removed": total_span_length(spans),
        "removed_spans": spans,
    }
    computed = joined.select(
        "row", *(value.alias(name) for name, value in outputs.items())
    )
    passthrough = [name for name in documents.columns if name.lower() not in outputs]
    return computed.select(
        *(computed["row"][name].alias(name) for name in passthrough), *outputs
    )


def _build_line_windows(documents: DataFrame, width: int) -> DataFrame:
    def index_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(WHITE_SPACE)).alias("text")
        )

    def hash_window(*lines: Column) -> Column:
        digest = F.unhex(F.md5(F.concat_ws("\n", *(line["text"] for line in lines))))
        first = lines[0]["number"]
        last = lines[-1]["number"]
        return F.struct(
            digest.alias("digest"), first.alias("first"), last.alias("last")
        )

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), index_line), lambda line: line["text"] != ""
    )
    return select_keyed_texts(documents).select(
        "key", F.inline(sliding(non_blank, width, hash_window))
    )


def _text_outside_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines not covered by any span."""

    def build_mask(span: Column, i: Column) -> Column:
        gap = span["first"] - F.coalesce(F.get(spans, i - 1)["last"] + 1, F.lit(0))
        span_length = span["last"] - span["first"] + 1
        return F.concat(
            F.array_repeat(F.lit(True), gap), F.array_repeat(F.lit(False), span_length)
        )

    def apply_mask(keep_mask: Column) -> Column:
        return F.filter(
            lines, lambda _, i: F.coalesce(F.get(keep_mask, i), F.lit(True))
        )

    return F.array_join(
        let(F.flatten(F.transform(spans, build_mask)), apply_mask), "\n"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing three-line windows seen earlier in the corpus."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
    )

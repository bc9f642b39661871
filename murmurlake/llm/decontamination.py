"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps the minimum of every `w` consecutive k-gram hashes as a fingerprint. Two texts that
share `w + k - 1` consecutive words share such a run of hashes, and therefore its fingerprint. There
are no false negatives, although only about `2 / (w + 1)` of the k-grams are joined. Each match is
then expanded to candidate windows, which are verified word by word to rule out hash collisions.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003).
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.llm.arrays import (
    merge_overlapping_spans,
    empty_spans,
    sliding,
    total_span_length,
)
from murmurlake.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    read_corpus_table,
    materialize,
    document_text,
    without,
)
from murmurlake.operators.columns import compute_once
from murmurlake.sources.storage import Saved

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Pack each k-gram's hash (high bits) and position (low bits) so one minimum returns both.
_POSITION_BITS = 31


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_words`, matched `spans`, `n_hit` and `item_ids` for each row.

    A word matches if it is part of `window_words` consecutive words shared with a benchmark item
    (`item_id`, `text`), or of a complete shorter item. A-Z are lowercased, and positions are
    zero-based. Null and empty texts never match. Duplicate items count once; items with a null id
    produce matches but are omitted from `item_ids`. Duplicate documents each get an output row.
    `gram_words` affects performance only, not the result.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words),
        lengths=F.collect_set(F.size("words")),
    )
    lengths = sorted(windows.measures["lengths"]) or [window_words]
    texts = select_keyed_texts(documents)
    with materialize(
        _build_benchmark_fingerprints(windows.frame, lengths, gram_words)
    ) as benchmark_fingerprints:
        matches = materialize(
            _match_fingerprints(texts, benchmark_fingerprints, lengths, gram_words)
        ).frame
    spans = F.coalesce("spans", empty_spans())
    return (
        matches.filter("is_first")
        .join(_verify_matches(matches, texts, windows), "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            spans.alias("spans"),
            total_span_length(spans).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents with any `find_contamination` match, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window_words)
    return without(documents, contamination.filter("n_hit > 0"))


def _words(text: Column) -> Column:
    spaces = " " * len(_SEPARATORS)
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalised, " "), "")


def _winnow(words: Column, span: int, gram_words: int) -> Column:
    """Return packed fingerprints and positions that detect any shared run of `span` words."""
    k = min(gram_words, span)
    hashes = sliding(words, k, lambda *gram: F.xxhash64(F.lit(span), *gram))
    grams = F.transform(
        hashes,
        lambda gram_hash, pos: F.shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(pos),
    )
    return (
        grams if k == span else F.array_distinct(sliding(grams, span - k + 1, F.least))
    )


def _compute_winnowing_spans(lengths: Sequence[int], gram_words: int) -> dict[int, int]:
    """Map each window length to the winnowing span used to detect it.

    Matching a prefix is enough to locate a window, so all windows of at least `gram_words` words
    use the shortest such length and share a single pass over the texts.
    """
    shared_span = min(
        (length for length in lengths if length >= gram_words), default=gram_words
    )
    return {length: min(length, shared_span) for length in lengths}


def _extract_fingerprint(gram: Column) -> Column:
    return F.shiftright(gram, _POSITION_BITS)


def _extract_position(gram: Column) -> Column:
    return gram.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", document_text(benchmark).alias("text"))
    items = compute_once(items, "all", _words(F.col("text"))).filter(F.size("all") > 0)
    short_item_window = F.when(F.size("all") < window_words, F.array("all"))
    windows = short_item_window.otherwise(sliding(F.col("all"), window_words, F.array))
    return items.select("item_id", F.explode(windows).alias("words")).distinct()


def _build_benchmark_fingerprints(
    windows: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return one row per fingerprint, with its distinct window offsets and lengths in `reaches`."""
    words = F.col("words")
    spans = _compute_winnowing_spans(lengths, gram_words)
    gram_exprs = [
        F.when(F.size(words) == n, _winnow(words, spans[n], gram_words)[0])
        for n in spans
    ]
    fingerprinted = windows.withColumn("gram", F.coalesce(*gram_exprs))
    window_extent = F.struct(
        _extract_position(F.col("gram")).alias("before"), F.size(words).alias("length")
    )
    by_fingerprint = fingerprinted.groupBy(
        _extract_fingerprint(F.col("gram")).alias("fingerprint")
    )
    return by_fingerprint.agg(F.collect_set(window_extent).alias("reaches"))


def _match_fingerprints(
    texts: DataFrame,
    benchmark_fingerprints: Saved,
    lengths: Sequence[int],
    gram_words: int,
) -> DataFrame:
    """Return benchmark fingerprint matches, keeping each document's first row for its word count."""
    spans = sorted(set(_compute_winnowing_spans(lengths, gram_words).values()))
    grams = F.concat(*(_winnow(F.col("words"), span, gram_words) for span in spans))
    winnowed = compute_once(texts, "words", _words(F.col("text"))).select(
        "key", F.size("words").cast("long").alias("n_words"), grams.alias("grams")
    )
    exploded = winnowed.select(
        "key", "n_words", F.posexplode_outer("grams").alias("rank", "gram")
    )
    fingerprints = exploded.select(
        "key",
        "n_words",
        (F.coalesce("rank", F.lit(0)) == 0).alias("is_first"),
        _extract_fingerprint(F.col("gram")).alias("fingerprint"),
        _extract_position(F.col("gram")).alias("position"),
    )
    matched = fingerprints.join(
        broadcast_if_small(benchmark_fingerprints), "fingerprint", "left"
    )
    return matched.filter("is_first OR reaches IS NOT NULL").drop("fingerprint")


def _verify_matches(matches: DataFrame, texts: DataFrame, windows: Saved) -> DataFrame:
    """Verify candidate windows against the benchmark. Only texts with a match are tokenised again."""
    expanded = matches.select("key", "n_words", "position", F.inline("reaches"))
    first = F.col("position") - F.col("before")
    last = first + F.col("length") - 1
    in_bounds = expanded.filter((first >= 0) & (last < F.col("n_words")))
    candidate_span = F.struct(first.alias("first"), last.alias("last"))
    candidates = materialize(
        in_bounds.groupBy("key").agg(F.collect_set(candidate_span).alias("candidates"))
    )

    def extract_passage(span: Column) -> Column:
        words = F.transform(
            F.sequence(span["first"], span["last"]), lambda pos: F.col("all")[pos]
        )
        return F.struct(span.alias("span"), words.alias("words"))

    candidate_texts = texts.join(broadcast_if_small(candidates), "key")
    passages = compute_once(candidate_texts, "all", _words(F.col("text"))).select(
        "key", F.inline(F.transform("candidates", extract_passage))
    )
    return (
        passages.join(broadcast_if_small(windows), "words")
        .groupBy("key")
        .agg(
            merge_overlapping_spans(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's matched words and benchmark items, using ten-word windows."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

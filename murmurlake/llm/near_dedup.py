"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and use the k smallest hashes as its
   sketch. Documents with identical shingle sets collapse into one node, so they add no more work.
2. Build an inverted index from sketch hashes to nodes, with prefix filtering. Similar sketches
   share many hashes, so a node can be omitted from the posting lists of its most frequent ones
   without losing matches. This keeps boilerplate and common phrases from generating candidates.
3. Compare the members of each posting list with one pivot, which connects a cluster of any size in
   linear time. In lists that still span several components, search only cross-component pairs.
   Sketches can't separate near misses from matches, so those nodes are first reindexed by their
   full shingle sets.
4. Filter candidate pairs by the similarity estimated from the union of their sketches, then verify
   them with the exact Jaccard similarity of their shingles.

Neither posting list length nor candidates per node is capped, and there are no false positives.
The filters allow six standard deviations of sampling error, so the false negative rate is below
one in a million at the threshold, and zero for documents that fit entirely in their sketches. Both
sides of each join are materialized so that adaptive query execution can split a skewed hash or
pivot across tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmurlake.llm.components import connected_components
from murmurlake.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    read_corpus_table,
    document_sort_key,
    materialize,
    select_kept_documents,
)
from murmurlake.llm.words import split_words, iter_text_blocks
from murmurlake.sources.storage import Saved

DEVIATIONS = 6
# Salt long posting lists into slices of about this many members to spread them across tasks.
SLICE_MEMBERS = 512
# Repeat pivot rounds while unresolved posting lists have more unchecked pairs per member than this.
PAIRS_PER_MEMBER = 256

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A sketch size large enough to hold every shingle of any text.
_UNBOUNDED_SKETCH_SIZE = 2**31 - 1
# Relax bounds by this much so that rounding never excludes a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6

# Retains a materialized table until the search finishes, then deletes it.
_RetainFn = Callable[[Saved], Saved]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose word shingles have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )
        mean = self.sketch_size * self.threshold
        if mean - DEVIATIONS * (mean * (1 - self.threshold)) ** 0.5 < 1:
            raise ValueError(
                "So low a threshold needs larger sketches to find its links"
            )

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def least_intersection(self, size: Column, other_size: Column) -> Column:
        return self.threshold / (1 + self.threshold) * (size + other_size)

    def least_overlap(
        self, sample_size: Column, ratio: Column, population: Column
    ) -> Column:
        """Return a lower bound on sketch overlap, given the overlap `ratio` of the full set."""
        correction = F.greatest(F.lit(0.0), 1 - self.sketch_size / population)
        variance = (
            self.sketch_size * F.greatest(F.lit(0.0), ratio * (1 - ratio)) * correction
        )
        return F.ceil(
            sample_size * ratio - DEVIATIONS * F.sqrt(variance) - _ROUNDING_TOLERANCE
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle. A null, empty or blank text yields none and matches nothing. Each component
    is identified by its smallest id, whose row is kept; null ids sort last. Rows with the same id
    and text get the same result. Only the result remains in scratch space.
    """
    with ExitStack() as stack:
        groups = _assign_duplicate_groups(
            select_keyed_texts(documents), similarity, stack.enter_context
        )
        return materialize(groups).frame


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicates`."""
    return select_kept_documents(documents, find_near_duplicates(documents, similarity))


def _assign_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig, retain: _RetainFn
) -> DataFrame:
    sketches = retain(_build_sketches(texts, similarity)).frame
    by_digest = sketches.filter("size > 0").groupBy("digest", "size")
    distinct = by_digest.agg(_canonical_key(), F.first("sketch").alias("sketch"))
    nodes = retain(
        materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    ).frame

    components = _find_similarity_components(nodes, texts, similarity, retain)
    members = retain(
        materialize(_with_component(nodes.select("node", "digest", "key"), components))
    ).frame
    canonical_keys = retain(
        materialize(members.groupBy("component").agg(_canonical_key().alias("head")))
    ).frame
    canonical_by_digest = members.join(canonical_keys, "component").select(
        "digest", "head"
    )
    canonical_key = F.coalesce("head", "key")
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def _canonical_key() -> Column:
    return F.min(document_sort_key(F.col("key")))["key"].alias("key")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> Saved:
    """Replace `text` with the `size`, `digest` and `sketch` of its shingle set."""
    schema = f"{texts.drop('text').schema.toDDL()}, size long, digest binary, sketch array<long>"
    return materialize(
        texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hash_sets = list(_hash_shingles(block["text"], similarity.shingle_words))
        sketches = [hashes[: similarity.sketch_size] for hashes in hash_sets]
        columns = {
            **{name: block[name] for name in block.column_names if name != "text"},
            "size": pa.array(map(len, hash_sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets]
            ),
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
        }
        yield pa.record_batch(columns)


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    # Pad after each text so that one shorter than the shingle width still yields a shingle.
    pad_indices = np.repeat(words.offsets[1:], width - 1)
    padded = np.insert(words.vocabulary_hashes()[words.codes], pad_indices, 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes = (hashes ^ padded[position : position + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        padded_start = start + row * (width - 1)
        n_shingles = max(stop - start - width + 1, min(stop - start, 1))
        values = np.sort(
            hashes[padded_start : padded_start + n_shingles].view(np.int64)
        )
        yield np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _find_similarity_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, retain: _RetainFn
) -> DataFrame:
    """Return the components of the similarity graph in the `connected_components` schema."""
    postings = retain(_build_inverted_index(nodes, similarity)).frame
    indexed_ids = postings.select("node").distinct()
    indexed_nodes = retain(
        materialize(nodes.join(indexed_ids, "node").drop("digest"))
    ).frame
    node_lookup = broadcast_if_small(
        retain(materialize(indexed_nodes.select("key", "node")))
    )
    texts_by_node = texts.join(node_lookup, "key").groupBy("node")
    indexed_texts = retain(
        materialize(texts_by_node.agg(F.first("text").alias("text")))
    ).frame
    confirm_pairs = partial(_confirm, indexed_nodes, indexed_texts, similarity)

    pairs = _generate_pivot_pairs(postings, F.col("rest"), similarity, retain)
    components = retain(connected_components(confirm_pairs(pairs))).frame
    exact_config = replace(similarity, sketch_size=_UNBOUNDED_SKETCH_SIZE)
    with _find_unresolved_posting_lists(postings, components, similarity) as unresolved:
        if not unresolved.measures["pairs"]:
            return components
        with _build_sketches(
            indexed_texts.join(unresolved.frame, "node", "left_semi"), exact_config
        ) as hash_sets:
            postings = retain(
                _build_inverted_index(hash_sets.frame, exact_config)
            ).frame

    n_unchecked = float("inf")
    for attempt in count():
        with _find_unresolved_posting_lists(
            postings, components, exact_config
        ) as unresolved:
            prev_unchecked, n_unchecked = n_unchecked, unresolved.measures["pairs"]
            if not n_unchecked:
                return components
            known_edges = components.toDF("a", "b")
            if (
                n_unchecked <= PAIRS_PER_MEMBER * unresolved.rows
                or n_unchecked > prev_unchecked / 2
            ):
                remaining_pairs = _generate_cross_component_pairs(
                    unresolved.frame, exact_config
                )
                return retain(
                    connected_components(
                        known_edges.union(confirm_pairs(remaining_pairs))
                    )
                ).frame
            random_priority = F.struct(
                "is_outsider", F.xxhash64("node", F.lit(attempt))
            )
            priority = random_priority if attempt else F.col("rest")
            pairs = _generate_pivot_pairs(
                unresolved.frame, priority, exact_config, retain
            )
            components = retain(
                connected_components(known_edges.union(confirm_pairs(pairs)))
            ).frame


def _build_inverted_index(nodes: DataFrame, similarity: SimilarityConfig) -> Saved:
    """Build prefix-filtered posting lists, with one row per indexed hash `value` and `node`.

    All sketches use the same global order, rarest hash first. `rest` counts a node's hashes from
    this one onward, so it bounds the overlap with any node whose first shared hash is this one.
    `previous` is the preceding hash, or null if no other node shares it.
    """
    exploded = nodes.select("node", "size", F.explode("sketch").alias("value"))
    with materialize(
        exploded.groupBy("value").count().filter("count > 1")
    ) as shared_hashes:
        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
        ranked = exploded.join(shared_hashes.frame, "value").select(
            "value",
            "node",
            "size",
            F.row_number().over(frequency_window).alias("rest"),
            F.lead("value").over(frequency_window).alias("previous"),
        )
        max_match_size = F.col("size") / similarity.threshold
        min_overlap = similarity.least_overlap(
            F.least("size", F.lit(similarity.sketch_size)),
            F.lit(similarity.threshold),
            max_match_size,
        )
        return materialize(ranked.filter(F.col("rest") >= min_overlap))


def _is_candidate_pair(a: Column, b: Column, similarity: SimilarityConfig) -> Column:
    """Apply the length and positional filters, assuming this is the pair's first shared hash."""
    min_size = F.least(a["size"], b["size"])
    max_size = F.greatest(a["size"], b["size"])
    ratio = similarity.least_intersection(min_size, max_size) / max_size
    min_overlap = similarity.least_overlap(
        F.least(max_size, F.lit(similarity.sketch_size)), ratio, max_size
    )
    passes_length_filter = 100 * min_size >= similarity.min_percent * max_size
    return passes_length_filter & (F.least(a["rest"], b["rest"]) >= min_overlap)


def _get_distinct_candidate_pairs(
    posting_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    candidates = posting_pairs.filter(
        (a["node"] != b["node"]) & _is_candidate_pair(a, b, similarity)
    )
    endpoints = F.least(a["node"], b["node"]).alias("a"), F.greatest(
        a["node"], b["node"]
    ).alias("b")
    return candidates.select(*endpoints).distinct()


def _generate_pivot_pairs(
    postings: DataFrame,
    priority: Column,
    similarity: SimilarityConfig,
    retain: _RetainFn,
) -> DataFrame:
    """Generate candidate pairs between each posting list's highest-priority member and the rest."""
    member = F.struct("node", "size", "rest")
    pivot = F.max_by(member, F.struct(priority.alias("priority"), "node")).alias("b")
    pivots = retain(materialize(postings.groupBy("value").agg(pivot))).frame
    posting_pairs = postings.select("value", member.alias("a")).join(pivots, "value")
    return _get_distinct_candidate_pairs(posting_pairs, similarity)


def _find_unresolved_posting_lists(
    postings: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> Saved:
    """Find posting lists that span several components, reporting their comparison count as `pairs`.

    `is_outsider` flags nodes outside their list's largest component. With full shingle sets, drop
    members whose maximum overlap is too low to match even the smallest set in the list.
    """
    with materialize(_with_component(postings, components)) as labelled:
        component_stats = labelled.frame.groupBy("value", "component").agg(
            F.count("*").alias("count"), F.min("size").alias("size")
        )
        list_stats = component_stats.groupBy("value").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("members"),
            F.count("*").alias("components"),
            F.min("size").alias("least_size"),
        )
        with materialize(list_stats.filter("components > 1")) as unresolved:
            members = labelled.frame.join(unresolved.frame, "value")
            if similarity.sketch_size == _UNBOUNDED_SKETCH_SIZE:
                min_overlap = similarity.least_intersection(
                    F.col("size"), F.col("least_size")
                )
                members = members.filter(
                    F.col("rest") >= min_overlap - _ROUNDING_TOLERANCE
                )
            members = members.withColumn(
                "is_outsider", F.col("component") != F.col("largest")
            )
            return materialize(
                members, pairs=F.expr("sum(if(is_outsider, double(members), 0))")
            )


def _generate_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node outside its list's largest component with candidates in other components."""
    member = F.struct("node", "size", "rest", "previous", "component", "is_outsider")
    n_slices = F.ceil(F.col("members") / SLICE_MEMBERS)
    salted = postings.select(
        "value", F.pmod(F.xxhash64("node"), n_slices).alias("slice"), member.alias("a")
    )
    replicated = postings.filter("is_outsider").select(
        "value",
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
        member.alias("b"),
    )
    posting_pairs = salted.join(replicated, ["value", "slice"])
    cross_component = posting_pairs.filter(
        "NOT a.is_outsider OR a.component < b.component"
    )
    # Skip pairs with the same previous hash, since that hash's posting list already covers them.
    return _get_distinct_candidate_pairs(
        cross_component.filter("(a.previous = b.previous) IS NOT TRUE"), similarity
    )


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        renamed = nodes.select("node", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        pairs = pairs.join(renamed, side)
    return pairs


def _confirm(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    pairs: DataFrame,
) -> DataFrame:
    """Filter pairs by the union-sketch estimate, then by exact Jaccard similarity."""
    union = F.slice(
        F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, similarity.sketch_size
    )
    overlap = F.size(
        F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    )
    max_union_size = (F.col("size_a") + F.col("size_b")) / (1 + similarity.threshold)
    min_overlap = similarity.least_overlap(
        F.size(union), F.lit(similarity.threshold), max_union_size
    )
    candidates = (
        _join_pair_attributes(pairs, sketches, "size", "sketch")
        .filter(overlap >= min_overlap)
        .select("a", "b")
    )
    verify = partial(_verify_pairs, similarity=similarity)
    return _join_pair_attributes(candidates, texts, "text").mapInArrow(
        verify, "a long, b long"
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def get_shingles(text: pa.StringScalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        width = min(similarity.shingle_words, len(words))
        return set(zip(*(words[start:] for start in range(width))))

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return 100 * overlap >= similarity.min_percent * (len(a) + len(b) - overlap)

    for batch in batches:
        mask = map(
            is_similar,
            map(get_shingles, batch["text_a"]),
            map(get_shingles, batch["text_b"]),
        )
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% or higher Jaccard similarity of four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=4)).drop(
        "key"
    )

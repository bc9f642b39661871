"""Corpus bigram counts, stored as a tiled sparse matrix.

The vocabulary is hash-partitioned into `side` stripes, and words are indexed within each stripe.
Tile (row, column) holds the bigrams whose context is in stripe `row` and whose word is in stripe
`column`. This limits skew by spreading a frequent context or word over a whole row or column of
tiles, and each tile's task needs only two stripes. The grid grows with the corpus, without pruning.

Tiles, stripes and shuffled bigrams are encoded as rows of compressed arrays, since one Spark row
per bigram would be several times larger than the text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmurlake.llm.corpus import KEY_TYPE, materialize
from murmurlake.llm.words import TokenizedTexts, split_words, iter_text_blocks
from murmurlake.sources.storage import Saved

# End-of-text token, also used as the context of a text's first word. It can't collide with a word.
BOUNDARY_TOKEN = "\n"

TILE_TOKENS = 5_000_000
STRIPE_WORDS = 1_000_000
MIN_GRID_SIZE = 4
# Approximate number of compressed bytes of incoming bigrams that a task unpacks at a time.
_MAX_UNPACKED_BYTES = 6 * 2**20

Row = Mapping[str, pa.Scalar]
# A tile's rows as (input name, rows) pairs, in input order.
TileInputs = Iterator[tuple[str, Iterator[Row]]]


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffled to group bytes of equal significance."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_buffer()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return (
        np.stack(list(byte_planes), axis=1)
        .view(f"<u{data[0]}")
        .ravel()
        .astype(np.int64)
    )


def pack_words(words: pa.Array) -> bytes:
    word_list = pa.ListArray.from_arrays([0, len(words)], words)
    return zstandard.compress(pc.binary_join(word_list, " ")[0].as_buffer(), 3)


def unpack_words(packed: Iterable[pa.Scalar]) -> pa.Array:
    texts = filter(None, (zstandard.decompress(part.as_buffer()) for part in packed))
    return pc.split_pattern(pa.array(texts, pa.binary()), " ").flatten()


def lookup_word_indices(words: pa.Array, stripe: pa.Array) -> np.ndarray:
    """Return each word's index in the stripe. Out-of-vocabulary words map to `len(stripe)`."""
    return pc.index_in(words, stripe).fill_null(len(stripe)).to_numpy().astype(np.int64)


def make_single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


@dataclass(frozen=True)
class BigramCounts:
    """Materialized unigram and bigram tables, whose measures count entries seen `once` and `twice`.

    `stripes` has (`stripe`, sorted `words`, their `counts`), which also serve as context counts.
    `tiles` has (`tile`, `contexts`, `words`, `counts`) in sorted order, and their total `tokens`.
    """

    side: int
    tokens: int
    distinct_tokens: int
    stripes: Saved
    tiles: Saved


def count_bigrams(texts: DataFrame, tokens_per_tile: int = TILE_TOKENS) -> BigramCounts:
    """Count bigrams in `select_keyed_texts` output, with A-Z lowercased and an end token per text."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, hash long, count long"
    )
    word_counts = partial_counts.groupBy("word", "hash").agg(
        F.sum("count").alias("count")
    )
    counts_of_counts = {"once": F.sum("once"), "twice": F.sum("twice")}
    with materialize(word_counts, tokens=F.sum("count")) as vocabulary:
        num_tokens = vocabulary.measures["tokens"] or 0
        required_side = max(
            math.sqrt(num_tokens / tokens_per_tile), vocabulary.rows / STRIPE_WORDS
        )
        side = max(MIN_GRID_SIZE, math.ceil(required_side))
        striped = vocabulary.frame.withColumn("stripe", F.col("hash") % side)
        schema = "stripe long, words binary, counts binary, once long, twice long"
        stripes = materialize(
            striped.groupBy("stripe").applyInArrow(_pack_stripe, schema),
            **counts_of_counts,
        )
    inputs = {
        **replicate_stripes_to_tiles(
            stripes.frame.select("stripe", "words"), side, "row_words", "column_words"
        ),
        "bigrams": count_bigrams_by_tile(texts, side, per_document=False),
    }
    schema = "tile long, contexts binary, words binary, counts binary, tokens long"
    tiles = cogroup_tiles(
        inputs, side**2, _count_tile, f"{schema}, once long, twice long"
    )
    return BigramCounts(
        side,
        num_tokens,
        vocabulary.rows,
        stripes,
        materialize(tiles, **counts_of_counts),
    )


def replicate_stripes_to_tiles(
    stripes: DataFrame, side: int, row_key: str, column_key: str
) -> dict[str, DataFrame]:
    """Replicate each stripe to its row and its column of tiles, returned under the given keys."""

    def replicate(tile_expr: str) -> DataFrame:
        tiles = F.expr(
            f"explode(transform(sequence(0, {side - 1}), other -> {tile_expr}))"
        )
        return stripes.withColumn("tile", tiles)

    row_expr = f"stripe * {side} + other"
    column_expr = f"other * {side} + stripe"
    return {row_key: replicate(row_expr), column_key: replicate(column_expr)}


def cogroup_tiles(
    inputs: Mapping[str, DataFrame],
    num_partitions: int,
    process_tile: Callable[[int, TileInputs], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup the inputs by `tile`, streaming their rows to `process_tile` one input at a time."""
    input_names = list(inputs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(b.column_names, values))
            for b in batches
            for values in zip(*b.columns)
        )
        for tile, tile_rows in groupby(rows, lambda row: row["tile"].as_py()):
            yield from process_tile(
                tile, groupby(tile_rows, lambda row: input_names[row["input"].as_py()])
            )

    tagged = (
        df.withColumn("input", F.lit(index)) for index, df in enumerate(inputs.values())
    )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    partitioned = combined.repartitionById(
        num_partitions, (F.col("tile") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("tile", "input").mapInArrow(
        process_partition, schema
    )


def count_bigrams_by_tile(texts: DataFrame, side: int, per_document: bool) -> DataFrame:
    """Count bigrams within each block of texts, returning one row per block and non-empty tile.

    With `per_document`, the first `runs[0]` bigrams belong to document `keys[0]`, and so on.
    """
    schema = "tile long, contexts binary, words binary, counts binary"
    schema += f", runs binary, keys array<{KEY_TYPE}>"
    return texts.mapInArrow(partial(_partition_bigrams, side, per_document), schema)


def batch_bigram_rows(bigrams: Iterable[Row]) -> Iterator[list[Row]]:
    """Group rows from `count_bigrams_by_tile` into batches small enough to unpack at once."""
    batch, batch_bytes = [], 0
    for row in bigrams:
        batch.append(row)
        batch_bytes += row["contexts"].as_buffer().size + row["words"].as_buffer().size
        if batch_bytes >= _MAX_UNPACKED_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def unpack_bigrams(batch: list[Row]) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Decompress a batch of rows into contexts, words and counts."""
    return (
        unpack_words(row["contexts"] for row in batch),
        unpack_words(row["words"] for row in batch),
        np.concatenate([unpack(row["counts"]) for row in batch]),
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([BOUNDARY_TOKEN])]
        ),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _hash_words(tokens: TokenizedTexts) -> np.ndarray:
    return (tokens.vocabulary_hashes() >> np.uint64(40)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        tokens = _tokens(block["text"])
        columns = [tokens.vocabulary, _hash_words(tokens), np.bincount(tokens.codes)]
        yield pa.record_batch(columns, ["word", "hash", "count"])


def _count_singletons_and_doubletons(counts: np.ndarray) -> dict[str, int]:
    return {"once": int((counts == 1).sum()), "twice": int((counts == 2).sum())}


def _pack_stripe(words: pa.Table) -> pa.Table:
    words = words.sort_by("word")
    counts = words["count"].to_numpy()
    packed = {
        "words": pack_words(words["word"].combine_chunks()),
        "counts": pack_integers(counts),
    }
    return pa.table(
        make_single_row_batch(
            stripe=words["stripe"][0].as_py(),
            **packed,
            **_count_singletons_and_doubletons(counts),
        )
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column starts a new run. Values must be non-negative."""
    changes = [np.diff(column, prepend=-1) != 0 for column in columns]
    return np.flatnonzero(np.logical_or.reduce(changes))


def _partition_bigrams(
    side: int, per_document: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        tokens = _tokens(block["text"])
        stripe_ids = _hash_words(tokens) % side
        # Every text ends with the boundary token, so rolling makes it the next text's first context.
        word_ids = tokens.codes
        context_ids = np.roll(tokens.codes, 1)
        bigram_ids = context_ids.astype(np.int64) * len(stripe_ids) + word_ids
        doc_ids = np.repeat(
            np.arange(len(block)) * per_document, np.diff(tokens.offsets)
        )
        composite_keys, counts = np.unique(
            doc_ids * len(stripe_ids) ** 2 + bigram_ids, return_counts=True
        )
        doc_ids, bigram_ids = np.divmod(composite_keys, len(stripe_ids) ** 2)
        context_ids, word_ids = np.divmod(bigram_ids, len(stripe_ids))
        tile_ids = stripe_ids[context_ids] * side + stripe_ids[word_ids]
        order = np.argsort(tile_ids.astype(np.min_scalar_type(side**2)), kind="stable")

        rows, tile_doc_ids = [], []
        for start, stop in pairwise([*_find_run_starts(tile_ids[order]), len(order)]):
            indices = order[start:stop]
            run_starts = _find_run_starts(doc_ids[indices])
            tile_doc_ids.append(doc_ids[indices[run_starts]])
            rows.append(
                {
                    "tile": int(tile_ids[indices[0]]),
                    "contexts": pack_words(
                        tokens.vocabulary.take(context_ids[indices])
                    ),
                    "words": pack_words(tokens.vocabulary.take(word_ids[indices])),
                    "counts": pack_integers(counts[indices]),
                    "runs": pack_integers(np.diff(run_starts, append=len(indices))),
                }
            )
        offsets = np.cumsum([0, *map(len, tile_doc_ids)], dtype=np.int32)
        doc_keys = pa.ListArray.from_arrays(
            offsets, block["key"].take(np.concatenate(tile_doc_ids))
        )
        yield pa.RecordBatch.from_pylist(rows).append_column("keys", doc_keys)


def _count_tile(tile: int, inputs: TileInputs) -> Iterator[pa.RecordBatch]:
    stripes = {}
    bigram_ids = counts = np.zeros(0, np.int64)
    for name, rows in inputs:
        if name != "bigrams":
            stripes[name] = unpack_words(row["words"] for row in rows)
            continue
        for batch in batch_bigram_rows(rows):
            contexts, words, batch_counts = unpack_bigrams(batch)
            contexts = lookup_word_indices(contexts, stripes["row_words"])
            words = lookup_word_indices(words, stripes["column_words"])
            bigram_ids = np.append(bigram_ids, contexts << 32 | words)
            counts = np.append(counts, batch_counts)
            order = np.argsort(bigram_ids, kind="stable")
            run_starts = _find_run_starts(bigram_ids[order])
            bigram_ids = bigram_ids[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
    if len(bigram_ids):
        yield make_single_row_batch(
            tile=tile,
            contexts=pack_integers(bigram_ids >> 32),
            words=pack_integers(bigram_ids & 0xFFFFFFFF),
            counts=pack_integers(counts),
            tokens=int(counts.sum()),
            **_count_singletons_and_doubletons(counts),
        )

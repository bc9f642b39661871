"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory. Files under `records/` contain one frame per document, sorted by ascending
document id within and across files. All numbers are little-endian.

    frame     length: uint64 | checksum of length: uint32 | payload | checksum of payload: uint32
    payload   doc_id: int64 | doc_id is present: uint8 | bytes per id: uint8 | ids

Checksums are CRC-32, masked by a rotation and an addition so they stay effective on data with
embedded checksums. `index/` is a Parquet table of each frame's file, offset and size. It is
committed last, and files it doesn't reference aren't part of the dataset.
"""

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmurlake.llm.corpus import select_keyed_texts, read_corpus_table
from murmurlake.llm.files import (
    TaskFile,
    create_output_dir,
    open_file,
    estimate_read_tasks,
)
from murmurlake.llm.words import (
    BLOCK_BYTES,
    split_batch_by_size,
    split_words,
    iter_text_blocks,
)
from murmurlake.scoring.workers import cache_per_worker
from murmurlake.sources.storage import Folder, create_scratch_folder

# Each worker caches token ids for up to this many words, using about 60 MB.
MAX_CACHED_WORDS = 2_000_000

_MASK_DELTA = 0xA282EAD8
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, first_token long, n_tokens long"
)


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def decode_frames(data: bytes) -> Iterator[memoryview]:
    """Yield each frame's payload. Raise `ValueError` on a corrupt or truncated frame."""
    remaining = memoryview(data)

    def read_verified(size: int) -> memoryview:
        nonlocal remaining
        content, checksum = remaining[:size], remaining[size : size + _CHECKSUM_BYTES]
        if checksum != _checksum(content):
            raise ValueError(f"Damaged record at byte {len(data) - len(remaining)}")
        remaining = remaining[size + _CHECKSUM_BYTES :]
        return content

    while remaining:
        yield read_verified(int.from_bytes(read_verified(_LENGTH_BYTES), "little"))


def _checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


class _TokenEncoder:
    """Encode each text as packed token ids, terminated by `end_id`."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_binary())
        probe = " A cat's\t2 hats.\n\nOn  it "
        if by_word and self._encode(probe) != b"".join(
            map(self._encode, probe.split())
        ):
            raise ValueError(
                "This tokenizer reads white space, so it can't encode word by word"
            )

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        encoded = (
            self._join_words(texts)
            if self._by_word
            else map(self._encode, texts.to_pylist())
        )
        return (ids + self._end for ids in encoded)

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{'H' if self.id_bytes == 2 else 'I'}", *ids)

    def _join_words(self, texts: pa.Array) -> Iterator[bytes]:
        words = split_words(texts)
        _, offsets, ids = self._ids_of(words.vocabulary).take(words.codes).buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets].tolist()
        return (ids[start:stop].to_pybytes() for start, stop in pairwise(bounds))

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding only cache misses."""
        if len(self._words) > MAX_CACHED_WORDS:
            # Frequent words are cached early, so keep the oldest entries and evict the rest.
            oldest = slice(MAX_CACHED_WORDS // 2)
            self._words, self._word_ids = self._words[oldest], self._word_ids[oldest]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses).cast(pa.string())
        new_ids = pa.array(map(self._encode, new_words.to_pylist()), pa.large_binary())
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)


def write_token_records(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each text without special tokens, append `end_id`, and write a new dataset.

    `tokenizer_file` is a JSON file in the `tokenizers` format and is sent to the executors. Use
    `by_word` with tokenizers that split on whitespace and discard it. Each worker then encodes
    each distinct word once, producing the same ids several times faster.

    A null or empty text encodes to just `end_id`. Every row becomes a record, including duplicates.
    Null document ids sort last, and ties are broken by a hash of the text. Other columns are
    ignored. Empty input produces an empty index and no record files.
    """
    spark = documents.sparkSession
    load_encoder = partial(
        _TokenEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word
    )
    folder = Folder(spark, path)
    write_partition = partial(
        _write_file,
        create_output_dir(folder / "records"),
        cache_per_worker(spark, load_encoder),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    texts = select_keyed_texts(documents).select("key.*", "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        (folder / "index").path
    )


def _write_file(
    folder: str, loaded: Callable[[], _TokenEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    byte_offset = token_offset = 0
    with TaskFile(folder, ".records") as file:
        for block in iter_text_blocks(batches):
            encoder, entries = loaded(), []
            for doc_id, ids in zip(block["doc_id"].to_pylist(), encoder(block["text"])):
                header = struct.pack(
                    _HEADER_FORMAT, doc_id or 0, doc_id is not None, encoder.id_bytes
                )
                size, n_tokens = (
                    file.write(frame(header + ids)),
                    len(ids) // encoder.id_bytes,
                )
                entries.append((file.name, byte_offset, size, token_offset, n_tokens))
                byte_offset, token_offset = byte_offset + size, token_offset + n_tokens
            names = ["doc_id", "file", "offset", "size", "first_token", "n_tokens"]
            yield pa.record_batch(
                [block["doc_id"], *map(pa.array, zip(*entries))], names
            )


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read records as `doc_id`, `start`, `n_tokens` and `ids`, verifying every checksum.

    `start` is the record's global token offset, and `ids` holds little-endian 32-bit integers for
    `numpy.frombuffer`. Rows are returned in storage order, or in a permutation determined only by
    `shuffle_seed`. Only the index is shuffled; each task then fetches its own frames.
    """
    folder = Folder(spark, path)
    index = spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").path)
    # This unpartitioned window processes only one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = index.groupBy("file").agg(
        F.sum(F.sum("n_tokens")).over(preceding_files).alias("before")
    )
    start = F.coalesce("before", F.lit(0)) + F.col("first_token")
    entries = index.join(file_offsets, "file").select(
        "file", "offset", "size", start.alias("start")
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    records_dir = folder / "records"
    n_partitions = estimate_read_tasks(spark, records_dir.size())
    partitioned = entries.repartitionByRange(
        n_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    fetch = partial(_fetch_records, records_dir.uri)
    return partitioned.mapInArrow(
        fetch, "doc_id long, start long, n_tokens long, ids binary"
    )


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries in split_batch_by_size(batch, batch["size"], BLOCK_BYTES):
            doc_ids, sequences = [], []
            for payload in _read_payloads(folder, entries):
                doc_id, has_id, id_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
                doc_ids.append(doc_id if has_id else None)
                sequences.append(
                    np.frombuffer(payload, f"<u{id_bytes}", offset=_HEADER_BYTES)
                )
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "n_tokens": pa.array(map(len, sequences), pa.int64()),
                "ids": pa.array([ids.astype("<u4").tobytes() for ids in sequences]),
            }
            yield pa.record_batch(columns)


def _read_payloads(folder: str, entries: pa.RecordBatch) -> list[memoryview]:
    """Return each index entry's payload, opening each file once and reading in offset order."""
    storage_order = pc.sort_indices(
        entries, [("file", "ascending"), ("offset", "ascending")]
    )
    sorted_entries = entries.take(storage_order)
    file_names = sorted_entries["file"].to_numpy(zero_copy_only=False)
    payloads = []
    for first, stop in _iter_run_bounds(file_names[1:] != file_names[:-1]):
        payloads += _read_frames(folder, file_names[first], sorted_entries[first:stop])
    return [payloads[i] for i in np.argsort(storage_order)]


def _read_frames(
    folder: str, name: str, entries: pa.RecordBatch
) -> Iterator[memoryview]:
    """Yield payloads from one file, coalescing adjacent frames into a single read."""
    starts = entries["offset"].to_numpy()
    ends = starts + entries["size"].to_numpy()
    with open_file(f"{folder}/{name}") as file:
        for first, stop in _iter_run_bounds(starts[1:] != ends[:-1]):
            size = int(ends[stop - 1] - starts[first])
            data = file.read_at(size, int(starts[first]))
            try:
                # Zero-pad short reads so that a truncated file fails checksum validation.
                yield from decode_frames(data.ljust(size, b"\0"))
            except ValueError as error:
                raise ValueError(
                    f"{name}, from offset {starts[first]}: {error}"
                ) from error


def _iter_run_bounds(is_boundary: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return each run's (start, stop) indices, given a mask of boundaries between adjacent rows."""
    return pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(is_boundary) + 1]
    )


def export_tokens(
    documents: DataFrame, tokenizer_dir: str, path: str | None = None
) -> DataFrame:
    """Write a dataset with the word-level BPE and end id 1, then read it back as a manifest.

    Without a `path`, the dataset is written to scratch space and kept until the application ends.
    """
    spark = documents.sparkSession
    path = path or create_scratch_folder(spark).path
    tokenizer_file = f"{tokenizer_dir}/word_bpe_49k.json"
    write_token_records(documents, path, tokenizer_file, end_id=1, by_word=True)
    records = read_token_records(spark, path)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_record_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus and read back each document's token offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return export_tokens(documents, os.environ["TOKENIZER_DIR"])

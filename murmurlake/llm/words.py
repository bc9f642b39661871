"""Word tokenization of Arrow text batches within a task, in blocks that bound memory usage."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 * 2**20


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices whose total size, excluding the first row, is below `target_size`."""
    end_offsets = np.cumsum(row_sizes.to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // target_size, prepend=-1))
    for start, stop in pairwise([*slice_starts, len(end_offsets)]):
        yield batch.slice(start, stop - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with about `target_bytes` of `text` each. Texts are never split."""
    for batch in batches:
        for block in split_batch_by_size(
            batch, pc.binary_length(batch["text"]), target_bytes
        ):
            yield block
            # Workers are reused across tasks and would otherwise retain their peak allocation.
            pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text `i` are the `vocabulary` entries at `codes[offsets[i]:offsets[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        tokens = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_nonempty))[token_lists.offsets.to_numpy()]
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)

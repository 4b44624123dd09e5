"""Build sets of hashed word shingles, count them by hash bucket and compute intersection sizes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.batches import expand_counts, find_run_bounds, find_run_starts
from starload.llm.words import Words, combine_hashes, window_hashes

COARSE_GROUPS = 64

# Unrelated sets remain distinguishable as long as each bucket holds about this many tokens or fewer.
_TOKENS_PER_GROUP = 12
_BIT_BLOCK_SIZE = 4096


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words has a single shingle,
    and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[find_run_starts(doc_shingles)]
        else:
            yield (
                combine_hashes(*hashes[start:end, None], seed=1)
                if end > start
                else hashes[:0]
            )


def build_count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the tokens in each hash bucket. The bucket count grows with set size in powers of two."""
    num_buckets = max(
        COARSE_GROUPS, 1 << (len(tokens) // _TOKENS_PER_GROUP).bit_length()
    )
    return np.bincount(
        tokens.view(np.int64) & (num_buckets - 1), minlength=num_buckets
    ).astype(np.uint16)


def fold_count_vectors(vectors: Sequence[bytes], num_buckets: int) -> np.ndarray:
    """Fold serialized count vectors down to ``num_buckets`` buckets and return them as matrix rows."""
    rows = np.frombuffer(b"".join(vectors), np.uint16).reshape(-1, num_buckets)
    row_counts = np.fromiter(map(len, vectors), np.int64) // (
        num_buckets * rows.itemsize
    )
    return np.add.reduceat(rows, np.cumsum(row_counts) - row_counts, dtype=np.int32)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of ``sets[left[i]]`` and ``sets[right[i]]`` for each pair ``i``.

    Tokens shared by multiple sets become bitmap columns, which are compared one block at a time.
    """
    tokens = np.concatenate(sets)
    set_ids, _ = expand_counts(np.fromiter(map(len, sets), np.int64))
    order = np.argsort(tokens)
    doc_freqs = np.diff(find_run_bounds(tokens[order]))
    set_ids = set_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns, _ = expand_counts(doc_freqs[doc_freqs > 1])

    sizes = np.zeros(len(left), np.int64)
    for start, end in pairwise(find_run_bounds(columns // _BIT_BLOCK_SIZE)):
        block = columns[start:end] % _BIT_BLOCK_SIZE
        membership = np.zeros((len(sets), (block[-1] // 64 + 1) * 64), bool)
        membership[set_ids[start:end], block] = True
        bits = np.packbits(membership, axis=1).view(np.uint64)
        for offset in range(0, len(left), _BIT_BLOCK_SIZE):
            pairs = slice(offset, offset + _BIT_BLOCK_SIZE)
            sizes[pairs] += np.bitwise_count(
                bits[left[pairs]] & bits[right[pairs]]
            ).sum(1, dtype=np.int64)
    return sizes

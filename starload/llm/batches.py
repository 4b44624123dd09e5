"""Helpers for processing Arrow batches with numpy on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorized processing needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the indices from :func:`find_run_starts`, followed by the end of the last run."""
    return np.append(find_run_starts(*keys), len(keys[0]))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat index ``i`` ``counts[i]`` times; return the indices and each copy's 0-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def chunk_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of text."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for start, end in pairwise(find_run_bounds(np.cumsum(byte_lengths) // size)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no group spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)

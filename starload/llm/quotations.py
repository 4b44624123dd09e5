"""Word-by-word verification of candidate matches between passages and their source documents.

Each source is split into fixed-size blocks of words, and each passage into pieces aligned to those
blocks. Only the pieces and their blocks are shuffled, so a long source is spread across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import expand_counts, chunk_by_text_size
from starload.llm.words import Words
from starload.operators.relational import alias_columns

_BLOCK_WORDS = 64
_PIECE_BATCH_SIZE = 8192
_FIELDS = ("start", "end", "source", "shift")
_PIECES_SCHEMA = "doc_id long, start int, end int, source long, block int, reach int, size int, words string"


def quotations(passages: DataFrame) -> DataFrame:
    """Collect the word ranges to compare per document: its passages and its quoted source blocks.

    A passage is the word range ``[start, end)`` of ``doc_id``. Its candidate match is the same
    range, offset by ``shift`` words, in the ``source`` document.
    """
    start, end, source, shift = map(F.col, _FIELDS)

    def build_block_range(block_index: Column) -> Column:
        bounds = alias_columns(
            start=block_index * _BLOCK_WORDS, end=(block_index + 1) * _BLOCK_WORDS
        )
        return F.struct(
            source.alias("doc_id"), *bounds, source, F.lit(0).alias("shift")
        )

    blocks = F.sequence(
        *(
            ((position + shift) / _BLOCK_WORDS).cast("int")
            for position in (start, end - 1)
        )
    )
    range_structs = F.array_append(
        F.transform(blocks, build_block_range), F.struct("doc_id", *_FIELDS)
    )
    ranges = passages.select(F.inline(range_structs))
    return ranges.groupBy("doc_id").agg(
        F.collect_set(F.struct(*_FIELDS)).alias("quoted")
    )


def verify_quotations(docs_with_ranges: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the passages that match their source exactly.

    ``docs_with_ranges`` is the result of :func:`quotations` joined with each document's ``text``.
    """
    source_words = F.max(F.when(F.col("doc_id") == F.col("source"), F.col("words")))
    expected = F.expr(
        "substring_index(substring_index(original, ' ', reach), ' ', -size)"
    )
    return (
        docs_with_ranges.mapInArrow(_split_into_pieces, _PIECES_SCHEMA)
        .withColumn(
            "original", source_words.over(Window.partitionBy("source", "block"))
        )
        .filter("doc_id <> source")
        .groupBy("doc_id", "start", "end")
        .agg(F.every(expected.eqNullSafe(F.col("words"))).alias("agrees"))
        .filter("agrees")
        .drop("agrees")
    )


def _split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split word ranges at source block boundaries.

    Each piece has ``size`` words and is expected to end at word offset ``reach`` in its ``block``.
    """
    for chunk in chunk_by_text_size(batches):
        words, ranges = Words.of(chunk["text"]), chunk["quoted"].flatten()
        row_idx, _ = expand_counts(chunk["quoted"].value_lengths().to_numpy())
        starts, ends, sources, shifts = (
            ranges.field(name).to_numpy() for name in _FIELDS
        )
        source_starts = starts + shifts
        source_ends = np.minimum(ends, words.counts[row_idx]) + shifts
        block_counts = (
            (source_ends - 1) // _BLOCK_WORDS - source_starts // _BLOCK_WORDS + 1
        )
        all_range_idx, all_block_offsets = expand_counts(
            np.where(source_ends > source_starts, block_counts, 0)
        )
        word_strings = words.strings()
        for batch_start in range(0, len(all_range_idx), _PIECE_BATCH_SIZE):
            range_idx, block_offsets = (
                values[batch_start : batch_start + _PIECE_BATCH_SIZE]
                for values in (all_range_idx, all_block_offsets)
            )
            blocks = source_starts[range_idx] // _BLOCK_WORDS + block_offsets
            piece_starts = np.maximum(source_starts[range_idx], blocks * _BLOCK_WORDS)
            piece_ends = np.minimum(source_ends[range_idx], (blocks + 1) * _BLOCK_WORDS)
            columns = {
                "doc_id": chunk["doc_id"].take(row_idx[range_idx]),
                "start": starts[range_idx],
                "end": ends[range_idx],
                "source": sources[range_idx],
                "block": blocks.astype(np.int32),
                "reach": (piece_ends - blocks * _BLOCK_WORDS).astype(np.int32),
                "size": (piece_ends - piece_starts).astype(np.int32),
                "words": _join_words(
                    word_strings,
                    words.bounds[row_idx[range_idx]] + piece_starts - shifts[range_idx],
                    piece_ends - piece_starts,
                ),
            }
            yield pa.record_batch(columns)


def _join_words(
    words: pa.StringArray, starts: np.ndarray, sizes: np.ndarray
) -> pa.StringArray:
    piece_idx, word_offsets = expand_counts(sizes)
    list_offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    pieces = pa.ListArray.from_arrays(
        list_offsets, words.take(starts[piece_idx] + word_offsets)
    )
    return pc.binary_join(pieces, " ")

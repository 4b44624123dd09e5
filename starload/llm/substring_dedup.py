"""Substring deduplication: remove passages that already appear in an earlier document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import (
    expand_counts,
    find_run_bounds,
    find_run_starts,
    chunk_by_text_size,
    rebatch_by_group,
)
from starload.llm.corpus import broadcast_if_small, deduplicate_by_id, text_or_empty
from starload.llm.quotations import verify_quotations, quotations
from starload.llm.recompression import window_anchors
from starload.llm.words import Words, combine_hashes, window_hashes
from starload.operators.lookups import fits_broadcast
from starload.operators.skew import frequent_in_sample, sample_for_skew
from starload.scratch import materialize, materialize_with_metrics

# A range is ``size`` consecutive windows of a document that share a shuffle key (``name``), with a
# content hash (``wording``). ``repeat`` is set if an earlier document (``source``) has the same key
# and hash at ``source_start``. Otherwise, ``suspect`` is set if another document has the same key
# with a different hash. ``again`` lists the range's other start positions in the same document.
_RANGES_SCHEMA = (
    "name long, wording long, doc_id long, size int, repeat boolean, source long, "
    "source_start int, suspect boolean, start int, again array<int>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, "
    "text string"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Recompression assigns each window an anchor, a high-level symbol shared by all identical
    windows. There are far fewer anchors than windows, and only anchors are shuffled for the whole
    corpus. Inside a long duplicate, the ranges around a shared anchor match in full. Where they
    differ, such as at its edges, their windows are matched individually. Contiguous matches against
    the same earlier document are merged, and the resulting passage is verified word by word against
    its source before removal, so hash collisions never remove text. Windows are matched against the
    original input, not the deduplicated output. Each task first resolves duplicates locally. Anchors
    that are still skewed are salted, and only the earliest document of each salt group goes on to
    the global comparison.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word positions, and
    the remaining ``text`` with its original formatting. Null text is treated as empty, texts
    shorter than the window are unchanged, long texts are parsed without truncation, and duplicates
    within a single document are kept. Rows with a null id are dropped and the rest are deduplicated
    by id. Empty input returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    parse = partial(_iter_anchor_ranges, window=window)
    sample = sample_for_skew(texts).mapInArrow(parse, _RANGES_SCHEMA)
    (hot_keys,) = frequent_in_sample(sample, F.col("name"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(max(hot_keys.values(), default=1)))

    def classify_with_salting(ranges_df: DataFrame, may_be_skewed: Column) -> DataFrame:
        if hot_keys:
            ranges_df = _classify_ranges(ranges_df, F.when(may_be_skewed, salt))
        starts = F.array_append(F.coalesce("again", F.array()), F.col("start"))
        classified = _classify_ranges(ranges_df).withColumn("start", F.explode(starts))
        shift = F.when(F.col("repeat"), F.col("source_start") - F.col("start")).alias(
            "shift"
        )
        return classified.select("doc_id", "start", "size", "repeat", "source", shift)

    anchor_ranges = classify_with_salting(
        texts.mapInArrow(parse, _RANGES_SCHEMA), F.col("name").isin([*hot_keys])
    )
    anchor_ranges = materialize(anchor_ranges)
    candidates, num_ranges = _materialize_ranges(
        _merge_ranges_per_document(anchor_ranges.filter("NOT repeat")), "starts"
    )

    def prepare_for_join(doc_ranges: DataFrame, ranges: str) -> DataFrame:
        # If the texts must be shuffled, keep all joins in one plan so they reuse that shuffle.
        nonlocal num_ranges
        if fits_broadcast(docs.sparkSession, num_ranges):
            doc_ranges, num_ranges = _materialize_ranges(doc_ranges, ranges)
        return broadcast_if_small(doc_ranges, num_ranges)

    candidate_docs = texts.join(broadcast_if_small(candidates, num_ranges), "doc_id")
    single_windows = candidate_docs.mapInArrow(
        partial(_iter_single_windows, window=window), _RANGES_SCHEMA
    )
    matches = anchor_ranges.unionByName(
        classify_with_salting(single_windows, F.lit(True))
    ).filter("repeat")
    passages = prepare_for_join(
        quotations(_build_covering_passages(matches, window)), "quoted"
    )
    num_windows = F.col("end") - F.col("start") - (window - 1)
    duplicates = _merge_ranges_per_document(
        verify_quotations(texts.join(passages, "doc_id")).withColumn(
            "size", num_windows
        )
    )
    texts_with_ranges = texts.join(
        prepare_for_join(duplicates, "starts"), "doc_id", "left"
    )
    return texts_with_ranges.mapInArrow(partial(_cut, window=window), _RESULT_SCHEMA)


def _classify_ranges(ranges_df: DataFrame, group: Column | None = None) -> DataFrame:
    """Find duplicate (``repeat``) and candidate (``suspect``) ranges in a single shuffle.

    ``group`` is an optional salt. Where it is not null, a key is resolved only within each salt
    group, whose earliest document keeps the key for the next pass. All other ranges are rekeyed by
    a hash of their document id.
    """
    group = F.lit(None).cast("long") if group is None else group
    by_key = Window.partitionBy("name", "group")
    by_content = Window.partitionBy("name", "group", "wording").orderBy(
        "doc_id", "start"
    )
    doc_id, is_duplicate, is_candidate, is_representative = map(
        F.col, ("doc_id", "repeat", "suspect", "speaks")
    )
    first_id, first_start = (
        F.first(name).over(by_content) for name in ("doc_id", "start")
    )
    has_earlier_match = doc_id > first_id
    match_columns = {
        "repeat": is_duplicate | has_earlier_match,
        "source": F.when(has_earlier_match, first_id).otherwise(F.col("source")),
        "source_start": F.when(has_earlier_match, first_start).otherwise(
            F.col("source_start")
        ),
    }
    original_id = F.when(~is_duplicate, doc_id)
    min_id, max_id = (agg(original_id).over(by_key) for agg in (F.min, F.max))
    flag_columns = {
        "suspect": F.max(is_candidate).over(by_key) | (min_id < max_id),
        "speaks": F.isnotnull("group") & (doc_id == min_id),
    }
    return (
        ranges_df.withColumn("group", group)
        .withColumn("is_shared", F.count("*").over(by_key) > 1)
        .filter(F.col("is_shared") | is_duplicate | is_candidate | F.isnotnull("group"))
        .withColumns(match_columns)
        .withColumns(flag_columns)
        .filter(is_duplicate | is_candidate | is_representative)
        .withColumn(
            "name",
            F.when(is_representative, F.col("name")).otherwise(F.xxhash64(doc_id)),
        )
        .select(ranges_df.columns)
    )


def _merge_ranges_per_document(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent ranges and collect their ``starts`` and ``ends`` per document."""
    starts = F.collect_list("start")
    ends = F.collect_list(F.col("start") + F.col("size"))
    boundaries = (
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )
    return ranges_df.groupBy("doc_id").agg(*boundaries)


def _build_covering_passages(matches: DataFrame, window: int) -> DataFrame:
    """Return the fewest passages covering all matched words, each contiguous in a single source."""
    alignment_keys = ["doc_id", "source", "shift"]

    def select_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "doc_id"):
            ids, sources, shifts, starts, sizes = (
                column.to_numpy() for column in batch.columns
            )
            run_starts = find_run_starts(
                ids, sources, shifts, starts + sizes - np.cumsum(sizes)
            )
            ends = (
                starts[run_starts] + np.add.reduceat(sizes, run_starts) + window - 1
            ).astype(np.int32)
            passages = (
                batch.take(run_starts).drop_columns("size").append_column("end", ends)
            )
            doc_offsets = (
                expand_counts(np.diff(find_run_bounds(ids[run_starts])))[0] << 32
            )
            yield passages.take(
                _find_minimal_cover(
                    doc_offsets + starts[run_starts], doc_offsets + ends
                )
            )

    by_document = matches.select(*alignment_keys, "start", "size").repartition("doc_id")
    schema = "doc_id long, source long, shift int, start int, end int"
    return by_document.sortWithinPartitions(*alignment_keys, "start").mapInArrow(
        select_passages, schema
    )


def _find_minimal_cover(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of the fewest ranges that cover the union of all ranges."""
    order = np.lexsort((-ends, starts))
    order = order[find_run_starts(np.maximum.accumulate(ends[order]))]
    furthest = (np.searchsorted(starts[order], ends[order], "right") - 1).tolist()
    selected, index = [], 0
    while index < len(order):
        selected.append(index)
        index = max(furthest[index], index + 1)
    return order[selected]


def _materialize_ranges(doc_ranges: DataFrame, ranges: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the total size of its ``ranges`` arrays."""
    materialized, metrics = materialize_with_metrics(
        doc_ranges, ranges=F.sum(F.size(ranges))
    )
    return materialized, metrics["ranges"] or 0


def _iter_anchor_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        words = Words.of(chunk["text"])
        rows, starts = expand_counts(np.maximum(words.counts - window + 1, 0))
        hashes = words.hashes()
        positions = words.bounds[rows] + starts
        # An anchor depends only on its window, so a chunk's texts can be parsed as one sequence.
        anchors = window_anchors(hashes, window)[positions]
        bounds = find_run_bounds(anchors, rows)
        run_starts = bounds[:-1]
        ids = chunk["doc_id"].to_numpy()[rows[bounds[:-1]]]
        positional_hashes = combine_hashes(
            window_hashes(hashes, window)[positions], expand_counts(np.diff(bounds))[1]
        )
        content_hashes = np.add.reduceat(positional_hashes, run_starts)
        yield _classify_ranges_locally(
            anchors[run_starts],
            content_hashes,
            ids,
            starts[run_starts],
            np.diff(bounds),
        )


def _iter_single_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        words = Words.of(chunk["text"])
        rows, range_starts, range_ends = _flatten_ranges(chunk)
        range_indices, offsets = expand_counts(range_ends - range_starts)
        rows = rows[range_indices]
        starts = range_starts[range_indices] + offsets
        hashes, positions = words.hashes(), words.bounds[rows] + starts
        hash_pair = (
            window_hashes(hashes, window, seed)[positions] for seed in range(2)
        )
        ids = chunk["doc_id"].to_numpy()[rows]
        yield _classify_ranges_locally(*hash_pair, ids, starts, np.ones_like(starts))


def _flatten_ranges(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every range in the chunk's ``starts`` and ``ends``."""
    rows, _ = expand_counts(chunk["starts"].value_lengths().fill_null(0).to_numpy())
    return (
        rows,
        chunk["starts"].flatten().to_numpy(),
        chunk["ends"].flatten().to_numpy(),
    )


def _reduce_per_key(
    reducer: np.ufunc, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Reduce the values by key and return each element's group result, in input order."""
    order = np.argsort(keys)
    result = np.empty_like(values)
    bounds = find_run_bounds(keys[order])
    result[order] = np.repeat(
        reducer.reduceat(values[order], bounds[:-1]), np.diff(bounds)
    )
    return result


def _classify_ranges_locally(
    keys: np.ndarray,
    content_hashes: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Classify a chunk's ranges before the shuffle, with the earliest document representing each key.

    Ranges from the other documents are resolved locally and rekeyed by a hash of their document id,
    so they can be merged and are distributed evenly across partitions.
    """
    id_order = np.argsort(ids, kind="stable")
    earliest = id_order[
        _reduce_per_key(
            np.minimum, np.argsort(id_order, kind="stable"), keys ^ content_hashes
        )
    ]
    is_duplicate = ids[earliest] < ids
    sources = ids[earliest] * is_duplicate
    source_starts = starts[earliest] * is_duplicate
    is_resolved = _reduce_per_key(np.minimum, ids, keys) < ids
    is_candidate = (
        _reduce_per_key(np.maximum, is_resolved & ~is_duplicate, keys) & ~is_duplicate
    )
    keys = np.where(is_resolved, combine_hashes(ids), keys)
    content_hashes = np.where(is_resolved, 0, content_hashes)
    shifts = (source_starts - starts) * is_duplicate
    gaps = starts + sizes - np.cumsum(sizes)
    run_starts = find_run_starts(
        ids, np.where(is_resolved, -1, starts), is_duplicate, sources, shifts, gaps
    )
    columns = {
        "name": keys[run_starts].view(np.int64),
        "wording": content_hashes[run_starts].view(np.int64),
        "doc_id": ids[run_starts],
        "size": np.add.reduceat(sizes, run_starts).astype(np.int32),
        "repeat": is_duplicate[run_starts],
        "source": sources[run_starts],
        "source_start": source_starts[run_starts].astype(np.int32),
        "suspect": is_candidate[run_starts],
    }
    return _collapse_periodic_ranges(columns, starts[run_starts].astype(np.int32))


def _collapse_periodic_ranges(
    columns: dict[str, np.ndarray], starts: np.ndarray
) -> pa.RecordBatch:
    """Collapse ranges that differ only in their start, as in periodic text, into a single row."""
    keys = combine_hashes(*columns.values())
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order])
    first_indices = order[bounds[:-1]]
    other_indices = np.delete(order, bounds[:-1])
    offsets = bounds - np.arange(len(bounds))
    is_single = pa.array(np.diff(bounds) == 1)
    other_starts = pa.ListArray.from_arrays(
        offsets.astype(np.int32), starts[other_indices], mask=is_single
    )
    rows = (
        pa.record_batch(columns | {"start": starts})
        .take(first_indices)
        .append_column("again", other_starts)
    )
    return rows.take(np.argsort(first_indices))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        words = Words.of(chunk["text"])
        rows, starts, ends = _flatten_ranges(chunk)
        ends = ends + (window - 1)
        overlaps = np.append(False, starts[1:] <= ends[:-1])[: len(rows)]
        run_starts = find_run_starts(rows, np.cumsum(~overlaps))
        rows = rows[run_starts]
        starts = starts[run_starts]
        ends = np.maximum.reduceat(ends, run_starts)

        # Also remove each range's trailing whitespace, up to the next word or the end of the text.
        byte_ends = np.append(words.starts, words.offsets[-1])[
            words.bounds[rows] + ends
        ]
        byte_ends = np.minimum(byte_ends, words.offsets[rows + 1])
        byte_ranges = np.stack([words.starts[words.bounds[rows] + starts], byte_ends])
        row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        cleaned_texts = []
        for row in range(len(chunk)):
            cut_points = byte_ranges[
                :, row_offsets[row] : row_offsets[row + 1]
            ].T.ravel()
            bounds = [words.offsets[row], *cut_points, words.offsets[row + 1]]
            cleaned_texts.append(
                b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )

        ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(rows, ends - starts, len(chunk)).astype(np.int64),
            "removed": pa.ListArray.from_arrays(row_offsets, ranges),
            "text": pa.array(cleaned_texts, pa.string()),
        }
        yield pa.record_batch(columns)

"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A corpus is too large for one tree, so the search is partitioned into *cells* by prefix filtering.
Two sets that meet the threshold must share one of their rarest shingles, and a cell is the group
of documents that share one such shingle. Each cell is indexed and searched using count vectors
only. Text is fetched only for documents in a candidate pair, and pairs are verified and counted
within each task, so no stage materializes one row per pair.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.llm import rtree
from starload.llm.batches import (
    expand_counts,
    find_run_bounds,
    chunk_by_text_size,
    rebatch_by_group,
)
from starload.llm.corpus import broadcast_if_small, deduplicate_by_id, text_or_empty
from starload.llm.shingles import (
    COARSE_GROUPS,
    build_count_vector,
    fold_count_vectors,
    intersection_sizes,
    iter_shingle_sets,
)
from starload.operators.graphs import connected_components
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns
from starload.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temp_folder,
)

# The shingle frequency table has a fixed size. It affects performance only, never the result.
_COMMON_SHINGLES, _SLOT_BITS = 400_000, 23
_SHINGLE_COUNT_BATCH_SIZE = 1 << 22
# The search deduplicates pairs against this many earlier cells; verification checks all of them.
_MAX_CARRIED_CELLS = 16

# Computes the number of tiles needed from a row count and a total shingle count.
_TileCountFn = Callable[[Column, Column], Column]


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_rows: int = 1024,
    tile_shingles: int = 400_000,
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold and find connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``n_links``. Identical shingle sets are deduplicated before the search. A cell that exceeds
    ``tile_rows`` or ``tile_shingles`` is split into tiles that are searched pairwise, so a large
    cluster of near-duplicates is distributed across tasks without losing any links.

    Counting the links in such a cluster requires comparing all of its pairs. With ``count_links``
    disabled, ``n_links`` is omitted and the same components are much cheaper to compute: each tile
    is compared with the cell's first tile, and then only the documents outside the cell's largest
    component are compared with all others.

    A text with fewer than ``width`` words has one shingle, and long texts are not truncated. A null
    or blank text has no shingles and no links. Rows with a null id are dropped, duplicate ids count
    once, empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("need 0 < threshold <= 1 and a width of at least one word")
    least = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )

    def count_tiles(rows: Column, shingles: Column) -> Column:
        return F.least(
            F.ceil(F.greatest(rows / tile_rows, shingles / tile_shingles)), rows
        )

    with temp_folder(docs.sparkSession) as work_dir:
        profiles = materialize(_build_profiles(texts, width, least), work_dir)
        set_aggs = alias_columns(set_id=F.min("doc_id"), copies=F.count("*"))
        sets = materialize(
            profiles.filter("size > 0").groupBy("digest").agg(*set_aggs), work_dir
        )
        distinct_profiles = profiles.join(
            sets.select(F.col("set_id").alias("doc_id"), "copies"), "doc_id"
        )

        cells = _assign_cells(distinct_profiles, least, count_tiles, work_dir)
        members, metrics = materialize_with_metrics(
            cells, work_dir, tiles=F.max(F.array_max("tiles"))
        )
        entries = _explode_cells(members.join(distinct_profiles, "doc_id"))

        def find_links(tile_pairs: DataFrame) -> DataFrame:
            candidates, count = materialize_with_count(
                _search(tile_pairs, least), work_dir
            )
            candidate_ids = broadcast_if_small(
                candidates.select("doc_id").distinct(), count
            )
            with_text = candidates.join(members, "doc_id").join(
                texts.join(candidate_ids, "doc_id"), "doc_id"
            )
            return materialize(_verify(with_text, width, least), work_dir)

        def find_components(links: DataFrame) -> DataFrame:
            return connected_components(
                links.select(*alias_columns(a="doc_id", b="root")), work_dir
            )

        probe_tiles = F.col("tiles") if count_links else F.lit(1)
        links = find_links(
            _explode_tile_pairs(
                entries, _hash_to_tile("tiles"), probe_tiles, F.col("tiles")
            )
        )
        roots = find_components(links)
        if not count_links and (metrics["tiles"] or 0) > 1:
            if (
                outlier_pairs := _pair_outside_main_component(
                    entries, roots, count_tiles, work_dir
                )
            ) is not None:
                links = links.unionByName(find_links(outlier_pairs))
                roots = find_components(links)

        degrees = links.groupBy(F.col("doc_id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        linked_sets = degrees.join(roots, "node", "left").withColumnRenamed(
            "node", "set_id"
        )
        set_components = sets.join(linked_sets, "set_id", "left").select(
            "digest",
            F.coalesce("root", "set_id").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        set_lookup = lookup_by_key(
            F.col("digest"), set_components, "digest", {"root": None, "n_links": 0}
        )
        clustered = attach(profiles.select("doc_id", "size", "digest"), set_lookup)
        output_columns = alias_columns(
            n_shingles="size", component_id=F.coalesce("root", "doc_id")
        )
        return materialize(
            clustered.select(
                "doc_id", *output_columns, *(["n_links"] if count_links else [])
            )
        )


def _estimate_log_doc_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Return approximate log document frequencies, indexed by a shingle hash's leading bits."""

    def count_frequent_shingles(shingle_sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(shingle_sets)
        shingles.sort()
        repeats_after_second = shingles[2:][shingles[2:] == shingles[:-2]]
        bounds = find_run_bounds(repeats_after_second)
        slots = (repeats_after_second[bounds[:-1]] >> 64 - _SLOT_BITS).astype(np.int32)
        return pa.record_batch({"slot": slots, "holders": np.diff(bounds) + 2})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_by_text_size(batches):
            buffer.append(np.concatenate(list(iter_shingle_sets(chunk["text"], width))))
            if sum(map(len, buffer)) >= _SHINGLE_COUNT_BATCH_SIZE:
                yield count_frequent_shingles(buffer)
                buffer = []
        if buffer:
            yield count_frequent_shingles(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "slot int, holders long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("holders").alias("holders"))
    most_frequent = (
        totals.orderBy(F.desc("holders"), "slot").limit(_COMMON_SHINGLES).toArrow()
    )
    log_frequencies = np.zeros(1 << _SLOT_BITS, np.uint8)
    log_frequencies[most_frequent["slot"].to_numpy()] = np.log2(
        most_frequent["holders"].to_numpy()
    )
    return log_frequencies


def _build_profiles(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Compute each document's set ``size``, ``digest``, count vector and ``rarest`` shingles.

    At most ``size - ceil(least * size)`` of a set's shingles can be missing from a matching set.
    Keeping one more than that guarantees that their first shared shingle is in both prefixes.
    """
    log_frequencies = _estimate_log_doc_frequencies(texts, width)

    def select_rarest(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            log_frequencies[(shingles >> 64 - _SLOT_BITS).view(np.int64)], kind="stable"
        )
        return shingles[order[: len(shingles) - ceil(least * len(shingles)) + 1]].view(
            np.int64
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            shingle_sets = list(iter_shingle_sets(chunk["text"], width))
            columns = {
                "doc_id": chunk["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    blake2b(shingles, digest_size=16).hexdigest()
                    for shingles in shingle_sets
                ],
                "point": [
                    build_count_vector(shingles).tobytes() for shingles in shingle_sets
                ],
                "rarest": pa.array(
                    map(select_rarest, shingle_sets), pa.list_(pa.int64())
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, digest string, point binary, rarest array<long>"
    return texts.mapInArrow(profile_batches, schema)


def _assign_cells(
    profiles: DataFrame, least: Fraction, count_tiles: _TileCountFn, work_dir: Folder
) -> DataFrame:
    """Return each document's ``cells``, largest first, and the number of ``tiles`` in each."""

    def apply_size_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Drop entries that have no adjacent entry of a compatible size in the same cell."""
        for batch in filter(len, batches):
            cells = batch["cell"].to_numpy()
            sizes = batch["size"].to_numpy()
            is_size_compatible = (
                sizes[:-1] * least.denominator >= sizes[1:] * least.numerator
            )
            has_neighbor = np.concatenate(
                [[True], is_size_compatible & (cells[1:] == cells[:-1]), [True]]
            )
            yield batch.filter(has_neighbor[1:] | has_neighbor[:-1])

    entries = profiles.select(F.explode("rarest").alias("cell"), "size", "doc_id")
    sorted_entries = entries.orderBy(entries.columns)
    entries = materialize(
        sorted_entries.mapInArrow(apply_size_filter, entries.schema), work_dir
    )

    # Near-duplicates share many cells, so deduplicate cells that have identical members.
    members_hash = F.struct(
        *(F.bit_xor(F.xxhash64("doc_id", F.lit(seed))) for seed in range(2))
    )
    tiles = count_tiles(F.count("*"), F.sum("size"))
    cells = (
        entries.groupBy("cell")
        .agg(*alias_columns(rows=F.count("*"), tiles=tiles, roll_call=members_hash))
        .filter("rows > 1")
        .groupBy("roll_call", "rows", "tiles")
        .agg(F.min("cell").alias("cell"))
    )
    with_stats = attach(
        entries,
        lookup_by_key(F.col("cell"), cells, "cell", {"rows": None, "tiles": None}),
    )
    largest_first = F.sort_array(
        F.collect_list(F.struct("rows", "cell", "tiles")), asc=False
    )
    doc_cells = (
        with_stats.filter("rows IS NOT NULL")
        .groupBy("doc_id")
        .agg(largest_first.alias("all"))
    )
    return doc_cells.select(
        "doc_id", *alias_columns(cells="all.cell", tiles="all.tiles")
    )


def _explode_cells(members: DataFrame) -> DataFrame:
    """Return one row per document and ``cell``, with the cell's ``rank`` within that document."""
    return members.select("*", F.posexplode("cells").alias("rank", "cell")).select(
        *("doc_id", "copies", "size", "point", "cell", "rank"),
        F.get("tiles", "rank").alias("tiles"),
        F.slice("cells", 1, F.least("rank", F.lit(_MAX_CARRIED_CELLS))).alias(
            "earlier"
        ),
    )


def _hash_to_tile(tiles: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(tiles))


def _explode_tile_pairs(
    entries: DataFrame, tile: Column, probe_tiles: Column, tiles: Column
) -> DataFrame:
    """Replicate each entry per ``other`` tile. The first ``probe_tiles`` tiles pair with all tiles."""
    last_tile = F.when(tile < probe_tiles, tiles).otherwise(probe_tiles) - 1
    return entries.select(
        "*", *alias_columns(tile=tile, other=F.explode(F.sequence(F.lit(0), last_tile)))
    )


def _pair_outside_main_component(
    entries: DataFrame, roots: DataFrame, count_tiles: _TileCountFn, work_dir: Folder
) -> DataFrame | None:
    """Re-tile multi-tile cells so that each cell's main component is never compared with itself.

    Any pair that could still merge two components includes an outlier (a document outside the main
    component), so connectivity is preserved. Returns ``None`` if there are no outliers.
    """
    with_roots = (
        entries.filter("tiles > 1")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    components = with_roots.groupBy("cell", "root").agg(
        *alias_columns(rows=F.count("*"), shingles=F.sum("size"))
    )
    main_component = F.max(F.struct("rows", "shingles", "root"))
    outlier_tiles = count_tiles(
        *(F.sum(name) - main_component[name] for name in ("rows", "shingles"))
    )
    cells = components.groupBy("cell").agg(
        *alias_columns(main=main_component["root"], stray_tiles=outlier_tiles)
    )
    cells, count = materialize_with_count(cells.filter("stray_tiles > 0"), work_dir)
    if not count:
        return None
    cell_lookup = lookup_by_key(
        F.col("cell"), cells, "cell", {"main": None, "stray_tiles": None}, count
    )
    probe_tiles = F.col("stray_tiles")
    is_main = F.col("root") == F.col("main")
    tile = F.when(is_main, probe_tiles + _hash_to_tile("tiles")).otherwise(
        _hash_to_tile("stray_tiles")
    )
    entries_to_retile = attach(with_roots, cell_lookup).filter(probe_tiles.isNotNull())
    return _explode_tile_pairs(
        entries_to_retile, tile, probe_tiles, probe_tiles + F.col("tiles")
    )


def _search(tile_pairs: DataFrame, least: Fraction) -> DataFrame:
    """Find documents with a candidate pair in each ``unit`` (a tile pair, usually a whole cell)."""
    tile, other = F.col("tile"), F.col("other")
    unit = F.xxhash64(F.least(tile, other), F.greatest(tile, other)).bitwiseXOR(
        F.col("cell")
    )
    entries = tile_pairs.select(
        *alias_columns(unit=unit, side=F.signum(tile - other).cast("int")),
        *("doc_id", "copies", "rank", "point", "earlier"),
    )
    return _repartition_by_unit(entries, "side").mapInArrow(
        partial(_search_units, least=least),
        "unit long, doc_id long, copies long, rank int, slot long, partners binary",
    )


def _repartition_by_unit(rows: DataFrame, sort_column: str) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit", sort_column)


def _search_units(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its ``slot`` in the unit and a ``partners`` bitmap over slots."""
    for batch in rebatch_by_group(batches, "unit"):
        units = batch["unit"].to_numpy()
        sides = batch["side"].to_numpy()
        unit_bounds = find_run_bounds(units)
        tile_bounds = find_run_bounds(units, sides)
        unit_indices = expand_counts(np.diff(unit_bounds))[0]
        tile_indices = expand_counts(np.diff(tile_bounds))[0]
        points = fold_count_vectors(batch["point"].to_pylist(), COARSE_GROUPS)
        order = rtree.packing_order(points, tile_indices)
        batch = batch.take(order)

        # In a single-tile unit, pair each row with later rows; otherwise, with the next tile.
        partner_starts = np.where(
            sides == 0, np.arange(len(batch)) + 1, tile_bounds[tile_indices + 1]
        )
        a, b = rtree.find_candidate_pairs(
            points[order], partner_starts, unit_bounds[unit_indices + 1], least
        )
        pair_order = np.argsort(a)
        a, b = _refine_candidate_pairs(
            batch["point"].to_pylist(), a[pair_order], b[pair_order], least
        )

        candidate_rows, slots, partners = [], [], []
        for start, end in pairwise(find_run_bounds(unit_indices[a])):
            rows, left, right = _filter_first_shared_cell(
                batch["earlier"], a[start:end], b[start:end]
            )
            adjacency = np.zeros((len(rows), len(rows)), bool)
            adjacency[left, right] = True
            candidate_rows.extend(rows)
            slots.extend(range(len(rows)))
            partners.extend(map(bytes, np.packbits(adjacency, axis=1)))
        if candidate_rows:
            candidates = batch.select(["unit", "doc_id", "copies", "rank"]).take(
                candidate_rows
            )
            yield candidates.append_column("slot", slots).append_column(
                "partners", partners
            )


def _refine_candidate_pairs(
    vectors: list[bytes], a: np.ndarray, b: np.ndarray, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that also pass the similarity bound at the finest resolution both vectors have."""
    group_counts = np.fromiter(map(len, vectors), np.int64) // np.uint16().itemsize
    shared_groups = np.minimum(group_counts[a], group_counts[b])
    is_candidate = np.ones(len(a), bool)
    for num_groups in np.unique(shared_groups[shared_groups > COARSE_GROUPS]):
        rows, pairs = np.flatnonzero(group_counts >= num_groups), np.flatnonzero(
            shared_groups == num_groups
        )
        boxes = rtree.Boxes.of_points(
            fold_count_vectors([vectors[row] for row in rows], num_groups)
        )
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * num_groups // _SHINGLE_COUNT_BATCH_SIZE
        ):
            is_candidate[chunk] = boxes.may_link(
                *np.searchsorted(rows, [a[chunk], b[chunk]]), least
            )
    return a[is_candidate], b[is_candidate]


def _filter_first_shared_cell(
    earlier_cells: pa.ListArray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep pairs that share no earlier cell, returning their rows and the pairs as indices into them.

    Each pair is assigned to the first cell containing both documents, so it is counted exactly once.
    """
    start, end = a.min(), b.max() + 1
    cell_lists = earlier_cells.slice(start, end - start)
    cells = np.split(
        cell_lists.flatten().to_numpy(), np.cumsum(cell_lists.value_lengths())[:-1]
    )
    is_new = intersection_sizes(cells, a - start, b - start) == 0
    a, b = a[is_new] - start, b[is_new] - start
    is_paired = np.zeros(end - start, bool)
    is_paired[a] = is_paired[b] = True
    new_indices = np.cumsum(is_paired) - 1
    return np.flatnonzero(is_paired) + start, new_indices[a], new_indices[b]


def _verify(candidates: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Verify pairs exactly, returning per unit each linked document's ``links`` and component root."""

    def verify_unit(unit: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        bitmaps = np.frombuffer(b"".join(unit["partners"].to_pylist()), np.uint8)
        pairs = np.nonzero(np.unpackbits(bitmaps.reshape(len(unit), -1), axis=1))
        rows, a, b = _filter_first_shared_cell(unit["earlier"], *pairs)
        if not len(rows):
            return iter(())
        unit = unit.take(rows)
        sets = [
            shingles
            for chunk in chunk_by_text_size([unit])
            for shingles in iter_shingle_sets(chunk["text"], width)
        ]
        sizes = np.fromiter(map(len, sets), np.int64)
        overlaps = intersection_sizes(sets, a, b)
        is_match = (
            overlaps * least.denominator
            >= (sizes[a] + sizes[b] - overlaps) * least.numerator
        )
        a, b = np.append(a[is_match], b[is_match]), np.append(b[is_match], a[is_match])
        ids = unit["doc_id"].to_numpy()
        link_counts = np.zeros(len(unit), np.int64)
        np.add.at(link_counts, a, unit["copies"].to_numpy()[b])
        return zip(
            *(
                values[link_counts > 0]
                for values in (ids, _min_component_ids(ids, a, b), link_counts)
            )
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "unit"):
            spans = pairwise(find_run_bounds(batch["unit"].to_numpy()))
            if rows := [
                row for start, end in spans for row in verify_unit(batch[start:end])
            ]:
                yield pa.record_batch(
                    list(np.array(rows).T), ["doc_id", "root", "links"]
                )

    earlier_cells = F.slice("cells", 1, "rank").alias("earlier")
    rows = candidates.select(
        "unit", "slot", "doc_id", "copies", "partners", earlier_cells, "text"
    )
    return _repartition_by_unit(rows, "slot").mapInArrow(
        verify_batches, "doc_id long, root long, links long"
    )


def _min_component_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's component. Edges must be listed in both directions."""
    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = np.arange(len(ids))
    a, b = ranks[a], ranks[b]
    while (is_unmerged := roots[a] != roots[b]).any():
        np.minimum.at(roots, roots[a[is_unmerged]], roots[b[is_unmerged]])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return ids[order[roots[ranks]]]

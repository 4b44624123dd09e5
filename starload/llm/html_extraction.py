"""Extract the main text of web pages by diffing each against its nearest same-host neighbour."""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate, chain, islice, repeat
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.batches import chunk_by_rows, chunk_by_text_size
from starload.llm.corpus import text_or_empty
from starload.llm.html_lines import FURNITURE, LINE_TYPE, UNMARKED, Line, text_lines
from starload.operators.relational import alias_columns
from starload.scratch import materialize
from starload.session import get_shuffle_partitions

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_SORT_COLUMNS = ("host", "path", "tiebreak")
_PARSED_SCHEMA = (
    "host string, path string, tiebreak long, page_id long, url string, digest long, "
    f"hashes array<long>, sizes array<int>, lines array<{LINE_TYPE}>, is_guest boolean, span int"
)
_OUTLINES_TYPE = "array<struct<path:string,page_id:long,hashes:array<long>>>"
_RUNS_SCHEMA = (
    "host string, path string, tiebreak long, span int, tolerance double, first long, last long, "
    f"before {_OUTLINES_TYPE}, after {_OUTLINES_TYPE}"
)
_RESULT_SCHEMA = "page_id long, url string, text string, partner_id long, n_shared_lines int, n_hinted_lines int"
_PAGE_BATCH_SIZE = 256

# Maximum fraction of text by which consecutive pages in a duplicate run may differ. Runs are
# nested, one per tolerance, so true duplicates can be told apart from short articles on a long
# template, which also look like duplicates.
_TOLERANCES = (0.0, *(0.5**exponent for exponent in range(12, 0, -1)))


class _Page(NamedTuple):
    host: str
    path: str
    tiebreak: int
    page_id: int | None
    url: str | None
    digest: int
    hashes: list[int]
    sizes: list[int]
    lines: list[Line]
    is_guest: bool
    span: int
    run: dict | None = None


class _PageOutline(NamedTuple):
    """The subset of a page's fields needed to use it as a comparison partner."""

    path: str
    page_id: int | None
    hashes: tuple[int, ...]


def extract_main_text(pages: DataFrame, reach: int = 3) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``partner_id`` and two line counts per page.

    Pages are sorted by host and path. A page's candidates are the ``reach`` pages on either side
    of it, and on either side of the run of duplicates and near-duplicates containing it, whatever
    the run's length. Its partner is the candidate with the longest common path prefix, excluding
    duplicates of the page; ties go to the nearer candidate, then the earlier one. All lines of the
    two pages are aligned as 64-bit hashes by longest common subsequence. Shared lines are removed
    as the site's template and counted in ``n_shared_lines``. Near-duplicates each retain the lines
    in which they differ.

    A diff cannot distinguish dynamic ads or comments from an article, nor a paragraph shared by
    two articles from a template. Plain prose in an article element is therefore retained, and
    other lines that the markup separates from the article are removed and counted in
    ``n_hinted_lines``. Blocks are joined with a single space, and pages are never truncated.

    The sorted pages are range-partitioned into even spans regardless of host size. Pages near a
    boundary are replicated to the adjacent span (``is_guest``), so results do not depend on the
    partitioning. Null or textless HTML yields an empty text. A page without a host or a neighbour
    has no partner. Each input row yields one output row, even if its id is null or duplicated.
    Empty input returns no rows, and other columns are ignored.
    """
    if reach < 1:
        raise ValueError("a page needs a reach of at least one neighbour")
    url = text_or_empty("url")
    page_id = F.col("page_id").cast("long")
    keyed_pages = pages.select(
        *alias_columns(
            host=F.lower(F.regexp_extract(url, _URL_PATTERN, 1)),
            path=F.regexp_extract(url, _URL_PATTERN, 2),
        ),
        *alias_columns(
            tiebreak=F.zeroifnull(page_id),
            page_id=page_id,
            url=F.col("url").cast("string"),
        ),
        *alias_columns(
            digest=F.xxhash64(text_or_empty("html")), html=text_or_empty("html")
        ),
    )
    overlap_starts, boundaries, overlap_ends = _compute_span_boundaries(
        keyed_pages, reach
    )
    parsed_schema, runs_schema, result_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_PARSED_SCHEMA, _RUNS_SCHEMA, _RESULT_SCHEMA)
    )

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches, "html"):
            rows = []
            for *fields, html in zip(*chunk.to_pydict().values()):
                key, fields = tuple(fields[: len(_SORT_COLUMNS)]), [
                    *fields,
                    *_build_outline(text_lines(html)),
                ]
                spans = range(
                    bisect_left(overlap_ends, key),
                    bisect_right(overlap_starts, key) + 1,
                )
                rows += [
                    (*fields, span != bisect_right(boundaries, key), span)
                    for span in spans
                ]
            yield _to_record_batch(rows, parsed_schema)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _find_duplicate_runs(_iter_pages(batches), reach)
        while chunk := list(islice(rows, _PAGE_BATCH_SIZE)):
            yield _to_record_batch(chunk, runs_schema)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _extract_page_text(*page_and_candidates)
            for page_and_candidates in _iter_with_candidates(
                _iter_pages(batches), reach
            )
        )
        while chunk := list(islice(rows, _PAGE_BATCH_SIZE)):
            yield _to_record_batch(chunk, result_schema)

    def partition_by_span(df: DataFrame) -> DataFrame:
        partitioned = df.repartitionById(len(boundaries) + 1, "span")
        return partitioned.sortWithinPartitions(*_SORT_COLUMNS, "url", "digest")

    # Parse twice so that runs can be found without shuffling or storing any text.
    parsed_pages = keyed_pages.mapInArrow(parse_pages, _PARSED_SCHEMA)
    outlines = parsed_pages.withColumn("lines", F.slice("lines", 1, 0))
    runs = _merge_runs_across_spans(
        materialize(partition_by_span(outlines).mapInArrow(find_runs, _RUNS_SCHEMA))
    )
    # A run row has a null URL and digest, so it sorts before the run's first page.
    return partition_by_span(
        parsed_pages.unionByName(runs, allowMissingColumns=True)
    ).mapInArrow(extract_texts, _RESULT_SCHEMA)


def _compute_span_boundaries(
    keyed_pages: DataFrame, reach: int
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return the overlap start key, boundary key and overlap end key for each span boundary.

    The overlap runs from the first key needed by the next span to the last key needed by the
    previous one. Only the sort keys are shuffled, and each task emits at most ``2 * reach`` keys.
    """

    def take_edge_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in filter(len, batches):
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            if len(buffer) > 2 * reach:
                buffer = pa.concat_batches([buffer[:reach], buffer[-reach:]])
        if buffer is not None:
            yield buffer.append_column("opens", pa.array(np.arange(len(buffer)) == 0))

    num_partitions = get_shuffle_partitions(keyed_pages.sparkSession)
    sorted_keys = (
        keyed_pages.select(*_SORT_COLUMNS)
        .repartitionByRange(num_partitions, *_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    edge_keys = sorted_keys.mapInArrow(
        take_edge_keys, "host string, path string, tiebreak long, opens boolean"
    )
    rows = edge_keys.collect()
    keys = [row[: len(_SORT_COLUMNS)] for row in rows]
    boundary_indices = [i for i, row in enumerate(rows) if row["opens"] and i]
    return (
        [keys[max(i - reach, 0)] for i in boundary_indices],
        [keys[i] for i in boundary_indices],
        [keys[min(i + reach, len(keys)) - 1] for i in boundary_indices],
    )


def _build_outline(lines: list[Line]) -> tuple[list[int], list[int], list[Line]]:
    """Return the hash and size of every line, and the lines that may be main content.

    Boilerplate (``FURNITURE``) is aligned like any other line, but its text need not be shuffled.
    Its size is 0, so duplicates are detected regardless of the surrounding boilerplate.
    """
    candidates, min_depth = [], np.inf
    for line in lines:
        min_depth = min(min_depth, line.joint)
        if line.hint != FURNITURE:
            candidates.append(
                line if min_depth == line.joint else line._replace(joint=min_depth)
            )
            min_depth = np.inf
    sizes = [0 if line.hint == FURNITURE else len(line.text) for line in lines]
    return [_hash_text(line.text) for line in lines], sizes, candidates


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    for chunk in chunk_by_rows(batches, _PAGE_BATCH_SIZE):
        fields = chunk["lines"].flatten().flatten()
        lines = map(
            Line, *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        )
        line_counts = chunk["lines"].value_lengths().fill_null(0).to_numpy()
        for row, num_lines in zip(chunk.drop_columns("lines").to_pylist(), line_counts):
            yield _Page(**row, lines=list(islice(lines, num_lines)))


def _iter_with_neighbours(
    pages: Iterable[_Page], reach: int
) -> Iterator[tuple[_Page, list[_Page], list[_Page]]]:
    """Yield each page the span owns with the same-host pages before and after it, nearest first."""
    window = deque(repeat(None, 2 * reach + 1), 2 * reach + 1)

    def get_neighbours(direction: int) -> list[_Page]:
        host = window[reach].host
        neighbours = (window[reach + direction * n] for n in range(1, reach + 1))
        return [other for other in neighbours if other and host and other.host == host]

    for next_page in chain(pages, repeat(None, reach)):
        window.append(next_page)
        if (page := window[reach]) and not page.is_guest:
            yield page, get_neighbours(-1), get_neighbours(1)


def _count_novel_chars(page: _Page, other: _Page | _PageOutline) -> int:
    """Count the characters in the lines of ``page`` that do not appear in ``other``."""
    other_hashes = set(other.hashes)
    return sum(
        size
        for line_hash, size in zip(page.hashes, page.sizes)
        if line_hash not in other_hashes
    )


def _page_distance(page: _Page, other: _Page) -> float:
    """Return the fraction of text that differs, or infinity if the pages cannot be duplicates."""
    changed_chars = max(
        _count_novel_chars(page, other), _count_novel_chars(other, page)
    )
    distance = changed_chars / max(sum(page.sizes), sum(other.sizes), 1)
    return distance if distance <= _TOLERANCES[-1] else np.inf


def _find_duplicate_runs(pages: Iterable[_Page], reach: int) -> Iterator[tuple]:
    """Yield one row per run of duplicates, with its index range in the span and its neighbours.

    The neighbours are null on a side where the run continues into another span.
    """

    def to_outlines(neighbours: list[_Page]) -> list[_PageOutline]:
        return [
            _PageOutline(other.path, other.page_id, tuple(other.hashes))
            for other in neighbours
        ]

    def close_run(
        tolerance: float, last: int, after: list[_PageOutline] | None
    ) -> tuple:
        first_page, first, before = open_runs.pop(tolerance)
        return (
            *first_page[: len(_SORT_COLUMNS)],
            first_page.span,
            tolerance,
            first,
            last,
            before,
            after,
        )

    open_runs = {}
    for index, (page, before, after) in enumerate(_iter_with_neighbours(pages, reach)):
        prev_distance, next_distance = (
            _page_distance(page, side[0]) if side else np.inf
            for side in (before, after)
        )
        for tolerance in _TOLERANCES[
            bisect_left(_TOLERANCES, min(prev_distance, next_distance)) :
        ]:
            if tolerance not in open_runs:
                open_runs[tolerance] = (
                    page,
                    index,
                    to_outlines(before) if prev_distance > tolerance else None,
                )
            if next_distance > tolerance:
                yield close_run(tolerance, index, to_outlines(after))
    for tolerance in list(open_runs):
        yield close_run(tolerance, index, None)


def _merge_runs_across_spans(runs: DataFrame) -> DataFrame:
    """Fill each fragment of a run that crosses spans with the neighbours of the full run.

    A span has at most two such fragments per tolerance, so the window partitions stay small.
    """
    is_fragment = F.isnull("before") | F.isnull("after")
    window = Window.partitionBy("tolerance")
    orders = {"before": ("span", "first"), "after": (F.desc("span"), F.desc("first"))}
    filled_neighbours = {
        side: F.last(side, ignorenulls=True).over(window.orderBy(*order))
        for side, order in orders.items()
    }
    merged = runs.where(~is_fragment).unionByName(
        runs.where(is_fragment).withColumns(filled_neighbours)
    )
    run = F.struct("first", "last", "before", "after")
    return merged.select(*_SORT_COLUMNS, "span", run.alias("run")).distinct()


def _iter_with_candidates(
    rows: Iterable[_Page], reach: int
) -> Iterator[tuple[_Page, list[_Page | _PageOutline]]]:
    """Yield each page the span owns with its candidates, longest common path prefix first.

    The candidates are the page's neighbours and the neighbours of the runs that contain it.
    """
    runs = []

    def iter_page_rows() -> Iterator[_Page]:
        for row in rows:
            if row.run is None:
                yield row
                continue
            neighbours = [
                (
                    offset,
                    _PageOutline(
                        other["path"], other["page_id"], tuple(other["hashes"])
                    ),
                )
                for side in ("before", "after")
                for offset, other in enumerate(row.run[side])
            ]
            runs.append((range(row.run["first"], row.run["last"] + 1), neighbours))

    for index, (page, before, after) in enumerate(
        _iter_with_neighbours(iter_page_rows(), reach)
    ):
        runs[:] = [
            (indices, neighbours)
            for indices, neighbours in runs
            if index < indices.stop
        ]
        run_neighbours = {
            entry
            for indices, neighbours in runs
            if index in indices
            for entry in neighbours
        }
        run_candidates = sorted(
            run_neighbours,
            key=lambda x: (x[0], x[1].path, str(x[1].page_id), x[1].hashes),
        )
        adjacent_candidates = sorted(
            [*enumerate(before), *enumerate(after)], key=lambda x: x[0]
        )
        candidates = [other for _, other in adjacent_candidates + run_candidates]
        candidates.sort(key=lambda other: -len(commonprefix([page.path, other.path])))
        yield page, candidates


def _extract_page_text(
    page: _Page, neighbours: Sequence[_Page | _PageOutline]
) -> tuple:
    # Skip neighbours with no shared lines, which reveal no template, and those that leave less
    # than half as much novel text as another, which are duplicates of the page. Neighbours that
    # share only boilerplate are the fallback.
    total_chars = sum(page.sizes)
    page_hashes = set(page.hashes)
    novel_counts = [(_count_novel_chars(page, other), other) for other in neighbours]
    candidates = [
        (novel_chars, other)
        for novel_chars, other in novel_counts
        if 0 < novel_chars < total_chars
    ] or [
        (novel_chars, other)
        for novel_chars, other in novel_counts
        if novel_chars and not page_hashes.isdisjoint(other.hashes)
    ]
    max_novel_chars = max((novel_chars for novel_chars, _ in candidates), default=0)
    partner = next(
        (
            other
            for novel_chars, other in candidates
            if 2 * novel_chars >= max_novel_chars
        ),
        None,
    )

    shared_positions = (
        longest_common_subsequence(page.hashes, partner.hashes) if partner else set()
    )
    content_positions = [pos for pos, size in enumerate(page.sizes) if size]
    shared_positions -= {
        pos for pos, line in zip(content_positions, page.lines) if line.prose
    }
    article_indices = _select_article_lines(
        page.lines,
        [i for i, pos in enumerate(content_positions) if pos not in shared_positions],
    )
    text = " ".join(page.lines[i].text for i in article_indices)
    num_hinted = len(page.hashes) - len(shared_positions) - len(article_indices)
    return (
        page.page_id,
        page.url,
        text,
        partner and partner.page_id,
        len(shared_positions),
        num_hinted,
    )


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> set[int]:
    """Return the ``left`` indices of a longest common subsequence, in linear space (Hirschberg)."""
    codes = {item: code for code, item in enumerate(set(left) & set(right))}
    common_indices = np.array([i for i, item in enumerate(left) if item in codes], int)
    left_codes = np.array([codes.get(item, -1) for item in left], int)

    def compute_lcs_lengths(indices: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(right_codes) + 1, np.int32)
        for code in left_codes[indices]:
            lengths[1:] = np.maximum.accumulate(
                np.maximum(lengths[1:], lengths[:-1] + (right_codes == code))
            )
        return lengths

    def align(indices: np.ndarray, right_codes: np.ndarray) -> Iterator[int]:
        min_length = min(len(indices), len(right_codes))
        prefix_length = np.append(
            left_codes[indices[:min_length]] == right_codes[:min_length], False
        ).argmin()
        yield from indices[:prefix_length].tolist()
        indices = indices[prefix_length:]
        right_codes = right_codes[prefix_length:]
        if len(indices) == 1 and left_codes[indices[0]] in right_codes:
            yield int(indices[0])
        elif len(indices) > 1 and len(right_codes):
            first_half, second_half = np.array_split(indices, 2)
            split = (
                compute_lcs_lengths(first_half, right_codes)
                + compute_lcs_lengths(second_half[::-1], right_codes[::-1])[::-1]
            ).argmax()
            yield from align(first_half, right_codes[:split])
            yield from align(second_half, right_codes[split:])

    return set(
        align(
            common_indices,
            np.array([codes[item] for item in right if item in codes], int),
        )
    )


def _select_article_lines(lines: Sequence[Line], indices: list[int]) -> list[int]:
    """Filter ``indices`` to the article's lines, based on markup structure and never on length."""
    indices = [
        i for i in indices if lines[i].prose or lines[i].headline or not lines[i].links
    ]
    unmarked = [i for i in indices if lines[i].hint == UNMARKED]
    if not all(lines[i].headline for i in unmarked):
        # A weak boilerplate hint must not remove prose in the article or main element, or all text.
        content_containers = {
            (lines[i].article, lines[i].in_main) for i in unmarked
        } - {(0, False)}
        in_containers = (
            i
            for i in indices
            if (lines[i].article, lines[i].in_main) in content_containers
        )
        indices = sorted({*unmarked, *(i for i in in_containers if lines[i].plain)})
    indices = [i for i in indices if lines[i].in_main] or indices

    headlines = [i for i in indices if lines[i].headline]
    if titled_articles := {lines[i].article for i in headlines} - {0}:
        return [i for i in indices if lines[i].article in titled_articles]
    body = [
        i for i in indices if i > min(headlines, default=-1) and not lines[i].headline
    ]
    if not headlines or not body or lines[body[0]].article:
        in_articles = [i for i in indices if lines[i].article]
        return sorted({*headlines, *in_articles}) if in_articles else indices
    return (
        _select_paragraph_lines(lines, indices, headlines[0], body[0])
        if lines[body[0]].plain
        else indices
    )


def _select_paragraph_lines(
    lines: Sequence[Line], indices: list[int], headline_index: int, body_start: int
) -> list[int]:
    """Keep all paragraphs, plus other text in the element enclosing the headline and body start."""
    depths_before = accumulate((line.joint for line in lines[headline_index:0:-1]), min)
    depths_after = accumulate((line.joint for line in lines[headline_index + 1 :]), min)
    depths = [*reversed(list(depths_before)), np.inf, *depths_after]
    return [i for i in indices if lines[i].plain or depths[i] >= depths[body_start]]

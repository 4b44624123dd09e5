"""Weighted data source mixing, where a document may belong to multiple sources."""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, cycle, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starload.llm.batches import chunk_by_rows
from starload.llm.corpus import WORD_PATTERN, deduplicate_by_id, text_or_empty
from starload.llm.flow import Pattern, Source, solve_min_cost_flow
from starload.operators.ordered import with_global_running_sums
from starload.operators.relational import literal_table, alias_columns
from starload.scratch import materialize, temp_folder

_SOURCES_SCHEMA = (
    "source string, weight double, source_size long, target double, routed long"
)
_ORIGINS_SCHEMA = (
    "pattern string, words_before long, rows_before long, block_rows double"
)
_SELECTED_SCHEMA = (
    "doc_id long, sources array<string>, size long, credited array<string>"
)
_BLOCK_ROWS, _BLOCKS_AT_ONCE = 48, 256


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``documents`` has ``doc_id``, ``sources``, ``size``, the number of ``copies`` in the mix, their
    total word count (``taken``), and the source each copy is attributed to (``credited``).
    ``sources`` has one row per ``source`` with its ``weight``, ``source_size``, ``target`` and
    allocated word count (``routed``). The allocation falls short of the target only when
    overlapping sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame


def compute_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], total: float
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit to the rest."""
    nonzero_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight
    }
    targets = dict.fromkeys(weights, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: limits[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]),
            remaining_words * nonzero_weights[source] / remaining_weight,
        )
        remaining_words -= targets[source]
        remaining_weight -= nonzero_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    *,
    sources: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixResult:
    """Choose the number of copies of each document so per-source word counts match the weights.

    The ``sources`` column holds a source name or an array of names. ``weights`` is either a mapping
    by name (missing sources get 0) or a sequence cycled over the sorted names. The total word
    budget is ``share`` times the corpus word count, and no document is used more than
    ``max_repeats`` times.

    Word counts are aggregated by pattern (a document's set of sources), and a minimum-cost flow
    allocates each pattern's words to the targets with minimal repetition. Each pattern's documents
    are then shuffled by ``seed`` and repeated cyclically, and its sources are assigned consecutive
    word ranges of that sequence. Documents are never split; the few dozen near a range boundary are
    assigned by size. Only the per-pattern totals are collected to the driver, and more than
    ``max_patterns`` patterns raises ``ValueError``.

    A null source or an empty array is treated as a separate source that sorts last. Null or blank
    text has size 0 and is never selected. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces an empty mix, and other columns are ignored.
    """
    spark = docs.sparkSession
    with temp_folder(spark) as temp_dir:
        doc_sizes_df = deduplicate_by_id(
            materialize(_measure_documents(docs, sources), temp_dir)
        )
        pattern_totals_df = doc_sizes_df.groupBy("pattern").agg(
            F.sum("size"), F.count("*")
        )
        pattern_totals = sorted(pattern_totals_df.limit(max_patterns + 1).collect())
        if len(pattern_totals) > max_patterns:
            raise ValueError(
                f"more than {max_patterns} patterns of sources; raise max_patterns"
            )
        blocks_df = _assign_blocks(
            doc_sizes_df.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id")),
            pattern_totals,
        )

    pools = {
        tuple(json.loads(pattern)): num_words
        for pattern, num_words, _ in pattern_totals
    }
    source_sizes = Counter()
    for pool, num_words in pools.items():
        source_sizes.update(dict.fromkeys(pool, num_words))
    weights = _resolve_weights(
        weights, sorted(source_sizes, key=lambda name: (name is None, name))
    )
    limits = {name: max_repeats * size for name, size in source_sizes.items()}
    targets = compute_capped_targets(weights, limits, share * sum(pools.values()))
    quotas = {name: round(num_words) for name, num_words in targets.items()}
    flow = solve_min_cost_flow(pools, quotas, max_repeats)

    routed_words = Counter()
    for allocation in flow.values():
        routed_words.update(allocation)
    summary_rows = [
        (
            name,
            float(weight),
            source_sizes[name],
            float(targets[name]),
            routed_words[name],
        )
        for name, weight in weights.items()
    ]
    num_copies = F.size("credited")
    documents_df = (
        blocks_df.mapInArrow(
            partial(_select_documents, pools=pools, flow=flow), _SELECTED_SCHEMA
        )
        .withColumns({"copies": num_copies, "taken": num_copies * F.col("size")})
        .select("doc_id", "sources", "size", "copies", "taken", "credited")
    )
    return MixResult(
        documents_df,
        literal_table(spark, summary_rows, StructType.fromDDL(_SOURCES_SCHEMA)),
    )


def _measure_documents(docs: DataFrame, sources: str) -> DataFrame:
    is_array = isinstance(docs.schema[sources].dataType, ArrayType)
    source_names = (F.col(sources) if is_array else F.array(sources)).cast(
        "array<string>"
    )
    null_pattern = F.array(F.lit(None).cast("string"))
    pattern = F.when(
        F.size(source_names) > 0, F.array_sort(F.array_distinct(source_names))
    ).otherwise(null_pattern)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(pattern=F.to_json(pattern), size=word_count),
    )


def _resolve_weights(
    weights: Mapping[Source, float] | Sequence[float], source_names: list[Source]
) -> dict[Source, float]:
    weight_by_source = (
        weights
        if isinstance(weights, Mapping)
        else dict(zip(source_names, cycle(weights)))
    )
    if any(weight < 0 for weight in weight_by_source.values()):
        raise ValueError("weights cannot be negative")
    return {name: weight_by_source.get(name, 0) for name in source_names}


def _assign_blocks(
    doc_sizes_df: DataFrame, pattern_totals: Sequence[tuple[str, int, int]]
) -> DataFrame:
    """Group each pattern's documents into evenly sized blocks, ordered by the ``lot`` hash.

    Each block's ``start`` is its word offset within the pattern.
    """
    order_by = ["pattern", "lot", "doc_id"]
    running_sums = {"reached": "size", "place": F.lit(1)}
    cumulative_df, _ = with_global_running_sums(doc_sizes_df, order_by, running_sums)
    offsets, words_before, rows_before = [], 0, 0
    for pattern, num_words, num_rows in pattern_totals:
        offsets.append(
            (
                pattern,
                words_before,
                rows_before,
                num_rows / max(num_rows // _BLOCK_ROWS, 1),
            )
        )
        words_before = words_before + num_words
        rows_before = rows_before + num_rows
    offsets = literal_table(
        doc_sizes_df.sparkSession, offsets, StructType.fromDDL(_ORIGINS_SCHEMA)
    )
    docs_by_size_desc = F.sort_array(
        F.collect_list(F.struct("size", "lot", "doc_id")), asc=False
    )
    return (
        cumulative_df.join(F.broadcast(offsets), "pattern")
        .groupBy(
            "pattern", F.expr("floor((place - rows_before - 1) / block_rows) AS block")
        )
        .agg(
            F.expr("min(reached - size - words_before) AS start"),
            docs_by_size_desc.alias("docs"),
        )
    )


def _select_documents(
    batches: Iterator[pa.RecordBatch],
    pools: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
) -> Iterator[pa.RecordBatch]:
    """Greedily assign each block's documents to sources, once per pass over the pattern.

    Each document goes to the word range with the most remaining capacity within the block.
    """
    list_type = pa.list_(pa.string())
    row_type = pa.struct(
        {
            "doc_id": pa.int64(),
            "sources": list_type,
            "size": pa.int64(),
            "credited": list_type,
        }
    )
    for blocks in chunk_by_rows(batches, _BLOCKS_AT_ONCE):
        rows = []
        for block in blocks.to_pylist():
            pool = tuple(json.loads(block["pattern"]))
            docs = [(doc["doc_id"], pool, doc["size"], []) for doc in block["docs"]]
            bounds, block_words = [0, *accumulate(flow[pool].values())], sum(
                doc[2] for doc in docs
            )
            for start in range(block["start"], bounds[-1], max(pools[pool], 1)):
                # Documents that fall past the last source's range are not selected.
                ranges = pairwise([*bounds, start + block_words])
                capacities = [
                    min(high, start + block_words) - max(low, start)
                    for low, high in ranges
                ]
                for _, _, size, credited in docs:
                    range_idx = capacities.index(max(capacities))
                    capacities[range_idx] -= size
                    credited += pool[range_idx : range_idx + 1] if size else ()
            rows += docs
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

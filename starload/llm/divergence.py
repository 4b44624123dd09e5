"""Vocabulary divergence between sources of the same language, and the terms that drive it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.corpus import text_or_empty
from starload.llm.term_counts import term_counts
from starload.operators.lookups import attach, lookup_by_hashed_key
from starload.operators.relational import alias_columns, union_by_name, top_per_key
from starload.scratch import materialize_with_count

# Shares are fixed-point integers (billionths), so sums are exact and order-independent.
FIXED_POINT_SCALE = 1_000_000_000

_GROUP_COLUMNS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    slice_terms: int = 1_000_000,
    tile_sources: int = 256,
) -> DataFrame:
    """Compute pairwise vocabulary divergence and the most overrepresented terms per source.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, computed
    over all texts.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its rows.
    In a source or a whole language with N occurrences of those terms, a term's share is
    ``1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``. The divergence of
    two shares p and q is their triangular discrimination, ``floor((p - q)**2 / (p + q))``.

    * Part ``pair`` has one item for every other source of the language. Its value is the
      divergence summed over all V terms.
    * Part ``term`` has the source's ``top_terms`` most overrepresented terms, relative to their
      share in the language.

    Ranks start at 1 within each source and part, by descending value; ties are broken by item in
    UTF-8 order. ``slice_terms`` and ``tile_sources`` bound memory use per machine and do not
    affect the result.

    A null text, language or source is treated as the empty string. A source without terms still
    gets its pairs, which are 0 if its language's vocabulary is empty. Long texts are not truncated
    and rows are not deduplicated. Empty input returns no rows; ids and all other columns are
    ignored.
    """
    if min(min_documents, smoothing, slice_terms, tile_sources) < 1:
        raise ValueError(
            "min_documents, smoothing, slice_terms and tile_sources must be positive"
        )
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP_COLUMNS, "text"))
    )
    counts = term_counts(texts, min_documents, slice_terms)
    groups, num_groups = materialize_with_count(
        _compute_group_stats(texts, counts, smoothing, tile_sources)
    )

    group_key = F.struct(*_GROUP_COLUMNS)
    stat_defaults = dict.fromkeys(groups.drop(*_GROUP_COLUMNS).columns)
    group_lookup = lookup_by_hashed_key(
        group_key,
        groups.withColumn("group", group_key),
        "group",
        stat_defaults,
        num_groups,
    )
    shares = attach(counts, group_lookup).withColumns(
        {
            "p": _scaled_share(F.col("count") + smoothing, "mass"),
            "q": _scaled_share(F.col("lang_count") + smoothing, "lang_mass"),
        }
    )
    terms = shares.filter("p > q").select(
        "id", *alias_columns(item="term", value=_divergence_term("p", "q"))
    )
    source_names = groups.select(*alias_columns(other_id="id", item="source"))
    pairs = _compute_pairwise_divergence(groups, shares).join(source_names, "other_id")

    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*order))
    parts = {
        "pair": pairs.withColumn("rank", rank),
        "term": top_per_key(terms, ["id"], order, top_terms, "rank"),
    }
    ranked = union_by_name(
        df.withColumn("part", F.lit(part)) for part, df in parts.items()
    )
    return ranked.join(groups, "id").select(
        *_GROUP_COLUMNS, "part", "item", "value", "rank"
    )


def _scaled_share(weight: Column, mass: str) -> Column:
    """Return the fixed-point share, using decimals where the product would overflow 64 bits."""
    long_share, decimal_share = (
        F.call_function("div", weight.cast(data_type) * FIXED_POINT_SCALE, F.col(mass))
        for data_type in ("long", "decimal(20,0)")
    )
    return 1 + F.when(weight < 2**63 // FIXED_POINT_SCALE, long_share).otherwise(
        decimal_share
    )


def _divergence_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compute_group_stats(
    texts: DataFrame, counts: DataFrame, smoothing: int, tile_sources: int
) -> DataFrame:
    """Return an ``id``, both denominators and the ``absent`` term share per language and source.

    Each row also has its language's ``vocabulary`` size and the number of ``tiles`` that the
    language's sources are split into.
    """
    zero_counts = texts.select(*_GROUP_COLUMNS, F.lit(0).alias("count"))
    totals = (
        union_by_name([zero_counts, counts])
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    vocabulary = counts.select("lang", F.col("term_id").alias("term")).distinct()
    aggregates = alias_columns(
        vocabulary=F.count("term"), lang_total=F.sum("total"), sources=F.count("total")
    )
    lang_stats = union_by_name([totals, vocabulary]).groupBy("lang").agg(*aggregates)
    # Avoid division by zero for an empty vocabulary, even though its shares are never used.
    smoothing_mass = smoothing * F.greatest("vocabulary", F.lit(1))
    return (
        totals.join(lang_stats, "lang")
        .select(
            *_GROUP_COLUMNS,
            "vocabulary",
            *alias_columns(
                mass=F.col("total") + smoothing_mass,
                lang_mass=F.col("lang_total") + smoothing_mass,
            ),
            F.ceil(F.col("sources") / tile_sources).alias("tiles"),
            F.monotonically_increasing_id().alias("id"),
        )
        .withColumn("absent", _scaled_share(F.lit(smoothing), "mass"))
    )


def _compute_pairwise_divergence(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum the divergence over the vocabulary for each pair of sources, using only nonzero counts.

    The baseline assumes that every term is absent from both sources. A first correction covers
    each source's own terms, grouped by share, assuming they are absent from the other source. A
    second covers terms present in both, which are the only ones joined by term. All three
    contributions are partially aggregated before the shuffle.
    """
    share_histogram = shares.groupBy("lang", "id", "absent", "tiles", "p").agg(
        F.count("*").alias("terms")
    )
    both_absent = _divergence_term("absent", "other_absent")
    one_present = _divergence_term("p", "other_absent")
    overlap_correction = (
        _divergence_term("p", "other_p")
        - one_present
        - _divergence_term("absent", "other_p")
        + both_absent
    )
    unordered_pairs = "id < other_id"
    ordered_pairs = "id <> other_id"
    contributions = [
        (
            _tiled_join(groups, groups, "lang").filter(unordered_pairs),
            F.col("vocabulary") * both_absent,
        ),
        (
            _tiled_join(share_histogram, groups, "lang").filter(ordered_pairs),
            F.col("terms") * (one_present - both_absent),
        ),
        (
            _tiled_join(shares, shares, "term_id").filter(unordered_pairs),
            overlap_correction,
        ),
    ]
    pair_key = alias_columns(
        low=F.least("id", "other_id"), high=F.greatest("id", "other_id")
    )
    pair_totals = (
        union_by_name(
            df.select(*pair_key, value.alias("value")) for df, value in contributions
        )
        .groupBy("low", "high")
        .agg(F.sum("value").alias("value"))
    )
    directions = (
        F.struct(*alias_columns(id=a, other_id=b))
        for a, b in (("low", "high"), ("high", "low"))
    )
    return pair_totals.select(F.inline(F.array(*directions)), "value")


def _tiled_join(rows: DataFrame, other_rows: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to ``other_rows`` on ``key``, salting the join key to avoid skew.

    Sources are hashed into tiles and each pair of tiles is joined separately, so neither a large
    language nor a term common to all sources ends up in a single task.
    """
    own_tile = F.pmod(F.hash("id"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    other_columns = {
        f"other_{name}": name
        for name in ("id", "absent", "p")
        if name in other_rows.columns
    }
    right = other_rows.select(
        key, *alias_columns(tile=all_tiles, other_tile=own_tile, **other_columns)
    )
    left = rows.select("*", *alias_columns(tile=own_tile, other_tile=all_tiles))
    return left.join(right.hint("shuffle_merge"), [key, "tile", "other_tile"])

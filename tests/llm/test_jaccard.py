from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starload.llm import jaccard, rtree
from starload.llm.jaccard import cluster_by_jaccard
from starload.llm.shingles import intersection_sizes
from starload.operators.lookups import BROADCAST_ROWS_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    edited,
    prose,
    table,
    split_words,
)


def brute_force_clusters(
    texts_by_id: dict, width: int, threshold: Fraction
) -> set[tuple]:
    def extract_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts_by_id.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged_cluster = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return {
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


def make_near_duplicate_corpus() -> dict:
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a b",
        "é a b",
        "la la la la",
        "la la la la la la",
    ]
    base_text, chain_text, long_text = (
        prose(rng, 150),
        prose(rng, 120),
        prose(rng, 6000),
    )
    texts += [edited(rng, base_text, rng.randint(0, 4)) for _ in range(70)] + [
        base_text.upper()
    ] * 40
    texts += [chain_text := edited(rng, chain_text, 1) for _ in range(25)]
    texts += [edited(rng, long_text, num_edits) for num_edits in (0, 20, 60, 110, 300)]
    texts += [f"{base_text[:400]} {prose(rng, rng.randint(1, 40))}" for _ in range(30)]
    unique_words = [f"w{i}" for i in range(102)]
    texts += [" ".join(unique_words[:size]) for size in (102, 92, 82)]
    return dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, tile_rows, broadcast_rows",
    [(3, "0.9", 1024, 10**6), (5, "0.8", 16, 0)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, settings, width, threshold, tile_rows, broadcast_rows
):
    settings(BROADCAST_ROWS_CONF, broadcast_rows)
    texts_by_id = make_near_duplicate_corpus()
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:30],
        (None, "no id at all"),
    ]
    actual = cluster_by_jaccard(
        with_conflicting_columns(table(spark, rows)),
        width=width,
        threshold=float(threshold),
        tile_rows=tile_rows,
    ).collect()
    assert len(actual) == len(texts_by_id)
    assert set(map(tuple, actual)) == brute_force_clusters(
        texts_by_id, width, Fraction(threshold)
    )


@pytest.mark.parametrize("width, threshold, tile_rows", [(3, "0.9", 4), (5, "0.8", 16)])
def test_clusters_match_brute_force_without_link_counts(
    spark, width, threshold, tile_rows
):
    texts_by_id = make_near_duplicate_corpus()
    result_df = cluster_by_jaccard(
        with_conflicting_columns(table(spark, list(texts_by_id.items()))),
        width=width,
        threshold=float(threshold),
        count_links=False,
        tile_rows=tile_rows,
    )
    expected = brute_force_clusters(texts_by_id, width, Fraction(threshold))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        row[:3] for row in expected
    )


def test_near_duplicate_search_scales_linearly(spark, monkeypatch):
    original_search = jaccard._search
    rows_searched = {}

    def search_spy(paired_df, threshold):
        rows_searched[num_docs] = rows_searched.get(num_docs, 0) + paired_df.count()
        return original_search(paired_df, threshold)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    text = prose(Random(4), 200)
    for num_docs in (300, 600):
        docs_df = table(
            spark, [(doc_id, f"{text} n{doc_id}") for doc_id in range(num_docs)]
        )
        result_df = cluster_by_jaccard(docs_df, count_links=False, tile_rows=32)
        assert {row.component_id for row in result_df.collect()} == {0}
    assert rows_searched[600] < 2.5 * rows_searched[300]


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_clusters(spark, count_links):
    assert cluster_by_jaccard(table(spark, []), count_links=count_links).isEmpty()


def test_rtree_returns_exactly_the_pairs_satisfying_jaccard_bound():
    rng = np.random.default_rng(0)
    centroids = rng.poisson(rng.uniform(1, 9, (12, 1)), (12, 16))
    points = centroids[rng.integers(12, size=700)] + rng.poisson(0.3, (700, 16))
    points = points[rtree.packing_order(points, np.zeros(700, int))]
    a, b = rtree.find_candidate_pairs(
        points, np.arange(1, 701), np.full(700, 700), Fraction(9, 10)
    )

    min_sums, max_sums = (
        op(points[:, None], points).sum(axis=2) for op in (np.minimum, np.maximum)
    )
    is_candidate = np.triu(10 * min_sums >= 9 * max_sums, 1)
    assert is_candidate.any()
    assert sorted(zip(a, b)) == list(zip(*np.nonzero(is_candidate)))


def test_intersection_sizes_across_multiple_bitset_blocks():
    rng = np.random.default_rng(1)
    sets = [
        rng.choice(20_000, size, replace=False) for size in (0, 5, 9000, 15_000, 12_000)
    ]
    a, b = np.triu_indices(len(sets), 1)
    assert intersection_sizes(sets, a, b).tolist() == [
        len({*sets[i]} & {*sets[j]}) for i, j in zip(a, b)
    ]

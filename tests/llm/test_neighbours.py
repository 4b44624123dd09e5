from collections import defaultdict

import numpy as np
import pytest

from starload.llm.neighbours import NeighbourIndex, search_by_dimension
from starload.llm.routing import partition_graph, build_neighbour_graph
from tests.llm.corpus import with_conflicting_columns, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(32, 16))
    points = centres[np.arange(count) % 32] + rng.normal(0, 0.3, (count, 16))
    return points.astype(np.float32).astype(np.float64)


def compute_recall(results: list, vectors: dict, k: int) -> float:
    """Return recall@k, asserting that the results have correct ranks, scores and tie-breaking."""
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()])
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        assert [row.rank for row in rows] == list(range(1, len(exact_top_k) + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / len(results)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1024)
    neighbours = build_neighbour_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    partition_ids = partition_graph(neighbours, 3, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15


def test_few_probes_meet_recall_target_despite_duplicate_and_invalid_rows(spark):
    points = make_clustered_vectors(3000)
    points[2000:] = points[40]
    vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([1.0] * 15 + [x] for x in (None, np.nan, -np.inf)),
    ]
    rows = [*vectors.items(), (7, vectors[7]), (None, vectors[8])]
    rows += [(5000 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))

    index = NeighbourIndex.build(vectors_df, k=10, sample_rows=1600, shard_rows=100)
    results = index.search(vectors_df.filter("vec_id % 20 = 0")).collect()
    assert index.sizes.sum() == 3000
    assert index.recalls[index.router.partitions // 4] > 0.9
    assert {row.query_id for row in results} == set(range(0, 3000, 20))
    assert compute_recall(results, vectors, 10) >= 0.9


@pytest.mark.parametrize("count", [0, 1, 5])
def test_search_on_small_table_returns_all_other_rows(spark, count):
    vectors_df = table(spark, [(i, [1.0, -2.0]) for i in range(count)], VECTORS_SCHEMA)
    results = (
        NeighbourIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"))
        .collect()
    )
    assert sorted(results) == [(0, i, i, 5.0) for i in range(1, count)]


def test_mixed_dimension_vectors_are_not_silently_dropped(spark):
    rows = [(n, [float(n)] * dim) for n, dim in enumerate([2, 2, 2, 3, 3, 5], start=1)]
    vectors_df = table(spark, [*rows, (7, None), (8, [])], VECTORS_SCHEMA)
    results = search_by_dimension(vectors_df, vectors_df.filter("vec_id > 2")).collect()
    assert sorted(results) == [
        (3, 1, 2, 12.0),
        (3, 2, 1, 6.0),
        (4, 1, 5, 60.0),
        (5, 1, 4, 60.0),
    ]
    assert search_by_dimension(vectors_df, vectors_df.filter("vec_id > 6")).isEmpty()
    with pytest.raises(ValueError, match="3 different lengths"):
        NeighbourIndex.build(vectors_df)

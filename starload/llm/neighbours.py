"""Approximate maximum inner product search (MIPS) using learned partitions."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.batches import expand_counts, find_run_bounds
from starload.llm.corpus import deduplicate_by_id
from starload.llm.routing import Router, fit_router
from starload.operators.relational import literal_table, union_by_name, top_per_key
from starload.scratch import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_CALIBRATION_QUERIES, _QUERIES_AT_ONCE = 256, 128
_FEWEST_PARTITIONS = 64
_SAMPLED_PER_PARTITION = 24


@dataclass(frozen=True)
class NeighbourIndex:
    """A partitioned vector index and the router that maps vectors to its partitions.

    ``rows`` has ``vec_id``, ``embedding`` and the partition id ``part``. ``recalls[n]`` is the
    recall@k, measured against brute force, when probing ``n + 1`` partitions. An empty index has
    no router.
    """

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    shard_rows: int
    k: int
    recalls: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        k: int = 20,
        sample_rows: int = 12_288,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Learn the partitions from at most ``sample_rows`` vectors, then index all vectors.

        A larger sample allows more partitions. Vectors that are null, all zero, or contain null,
        infinite or NaN values are excluded. Rows with a null id are dropped, the rest are
        deduplicated by id, and other columns are ignored. Mixed dimensions raise ``ValueError``
        because their inner product is undefined; use :func:`search_by_dimension` for such input.
        """
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts = valid_df.groupBy(F.size("embedding")).count().collect()
        if not dimension_counts:
            return cls(valid_df, None, np.zeros(0, int), shard_rows, k, np.ones(1))
        if len(dimension_counts) > 1:
            raise ValueError(
                f"one index cannot hold vectors of {len(dimension_counts)} different lengths"
            )
        ((_, num_vectors),) = dimension_counts

        sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(num_vectors))
        sample = (
            valid_df.filter(sample_key < sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        num_holdout = min(_CALIBRATION_QUERIES, len(sample) // 4)
        train_vectors = np.unique(_to_embedding_matrix(sample[num_holdout:]), axis=0)
        target_partitions = max(_FEWEST_PARTITIONS, num_vectors // shard_rows)
        depth = max(
            min(
                target_partitions, len(train_vectors) // _SAMPLED_PER_PARTITION
            ).bit_length()
            - 1,
            0,
        )
        router = fit_router(train_vectors, depth, np.random.default_rng(seed))

        def assign_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield batch.append_column(
                    "part", router.scores(_to_embedding_matrix(batch)).argmax(axis=1)
                )

        schema = StructType([*valid_df.schema, *StructType.fromDDL("part long")])
        indexed_df = materialize(valid_df.mapInArrow(assign_partitions, schema))
        index = cls(
            indexed_df,
            router,
            _count_rows_per_partition(indexed_df, router),
            shard_rows,
            k,
            np.ones(1),
        )
        return (
            replace(index, recalls=index.measure_recall(sample[:num_holdout]))
            if depth
            else index
        )

    def measure_recall(self, queries: pa.Table) -> np.ndarray:
        """Return the recall at each probe count, using brute-force search for a small query set."""
        k = self.k

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _rerank(queries, pa.table(batch), k).to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(search_exact, f"{_PAIRS_SCHEMA}, part long"), k
        ).toArrow()
        partition_ranks = np.argsort(
            self.router.ranking(_to_embedding_matrix(queries)), axis=1
        )
        id_to_row = {
            vec_id: row for row, vec_id in enumerate(queries["vec_id"].to_pylist())
        }
        probe_ranks = partition_ranks[
            [id_to_row[query_id] for query_id in ground_truth["query_id"].to_pylist()],
            ground_truth["part"],
        ]
        return np.cumsum(
            np.bincount(probe_ranks, minlength=self.router.partitions)
        ) / len(probe_ranks)

    def search(self, queries: DataFrame, recall: float = 0.96) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each query probes its most probable partitions: as many as reached ``recall`` during
        calibration, and more if they contain too few rows. All rows in those partitions are
        reranked by exact inner product, with ties broken by the smaller id. The row with the
        query's own id is excluded. Large partitions are split into shards, and their queries into
        blocks, to bound per-task memory.

        Queries are filtered and deduplicated like indexed rows. An empty query set or index
        returns no rows. The search fails if a query's dimension differs from the index's.
        """
        if self.router is None:
            return _rank_top_k(
                literal_table(
                    queries.sparkSession, [], StructType.fromDDL(_PAIRS_SCHEMA)
                ),
                1,
            )
        router = self.router
        partition_sizes = self.sizes
        k = self.k
        num_probes = int(np.searchsorted(self.recalls, recall)) + 1

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                if batch["embedding"].value_lengths().unique().to_pylist() != [
                    len(router.centre)
                ]:
                    raise ValueError(
                        f"every query must have the length {len(router.centre)}"
                    )
                ranking = router.ranking(_to_embedding_matrix(batch))
                min_probes = (np.cumsum(partition_sizes[ranking], axis=1) <= k).sum(
                    axis=1
                ) + 1
                probe_lists = [
                    partitions[: max(num_probes, minimum)]
                    for partitions, minimum in zip(ranking, min_probes)
                ]
                yield batch.append_column("parts", pa.array(probe_lists))

        def rerank_tile(query_block: pa.Table, index_shard: pa.Table) -> pa.Table:
            return _rerank(query_block, index_shard, k).drop_columns("part")

        valid_queries_df = _filter_valid_vectors(queries)
        schema = StructType(
            [*valid_queries_df.schema, *StructType.fromDDL("parts array<long>")]
        )
        routed_df = materialize(valid_queries_df.mapInArrow(route_queries, schema))
        routed_df = routed_df.select(
            "vec_id", "embedding", F.explode("parts").alias("part")
        )
        num_shards = _num_partition_splits(partition_sizes, self.shard_rows)
        num_blocks = _num_partition_splits(
            _count_rows_per_partition(routed_df, router), self.shard_rows
        )
        tiles = _group_by_tile(
            routed_df, "block", num_blocks, "shard", num_shards
        ).cogroup(_group_by_tile(self.rows, "shard", num_shards, "block", num_blocks))
        return _rank_top_k(tiles.applyInArrow(rerank_tile, _PAIRS_SCHEMA), k)


def search_by_dimension(
    vectors: DataFrame, queries: DataFrame, **build_kwargs: int
) -> DataFrame:
    """Search each query against vectors of the same dimension, building one index per dimension.

    ``build_kwargs`` are passed to :meth:`NeighbourIndex.build`. The result has the same schema as
    :meth:`NeighbourIndex.search`.
    """
    dimension_col = F.size("embedding")
    dimensions = sorted(
        dim for (dim,) in queries.select(dimension_col).distinct().collect() if dim
    )
    return union_by_name(
        NeighbourIndex.build(vectors.filter(has_dimension), **build_kwargs).search(
            queries.filter(has_dimension)
        )
        for has_dimension in (dimension_col == dim for dim in dimensions or [0])
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    deduplicated_df = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    return deduplicated_df.filter(is_finite & is_nonzero)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )


def _count_rows_per_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(router.partitions)]
    )


def _num_partition_splits(counts: np.ndarray, max_rows: int) -> Column:
    """Return the number of splits for each row's partition.

    The target split size is the smaller of ``max_rows`` and twice the mean partition size.
    """
    split_size = max(min(max_rows, 2 * counts.mean()), 1)
    return F.get(
        F.lit(np.maximum(np.ceil(counts / split_size), 1).astype(np.int32)), "part"
    )


def _group_by_tile(
    df: DataFrame,
    salt_col: str,
    num_salts: Column,
    replica_col: str,
    num_replicas: Column,
) -> GroupedData:
    """Group rows by (partition, shard, block) tile.

    Each row is hashed to one ``salt_col`` value and replicated across all ``replica_col`` values.
    """
    return (
        df.withColumn(salt_col, F.pmod(F.hash("vec_id"), num_salts))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .groupBy("part", "shard", "block")
    )


def _rank_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_key(
        pairs_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", *pairs_df.columns[1:])


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query, with their partition id (``part``)."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(candidates):
        candidates = _drop_excess_duplicates(candidates.sort_by("vec_id"), k + 1)
        candidate_matrix = np.ascontiguousarray(_to_embedding_matrix(candidates).T)
        ids = candidates["vec_id"].to_numpy()
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            query_idx, candidate_idx, scores = _find_top_k(
                queries.slice(start, _QUERIES_AT_ONCE), candidate_matrix, ids, k
            )
            results.append((query_idx + start, candidate_idx, scores))
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
    columns = {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": candidates["vec_id"].take(candidate_idx),
        "score": scores,
        "part": candidates["part"].take(candidate_idx),
    }
    return pa.table(columns)


def _drop_excess_duplicates(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` of each identical vector.

    Later copies lose every tie-break, so they can never appear in the results.
    """
    vectors = _to_embedding_matrix(rows)
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    _, copy_idx = expand_counts(np.diff(find_run_bounds(vector_bytes[order])))
    return rows.take(order[copy_idx < max_copies])


def _find_top_k(
    queries: pa.Table, candidate_matrix: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of each query's top ``k`` matches.

    A matrix product produces a shortlist. Its rounding depends on row position, so the final
    scores are summed one component at a time to give identical vectors the same score in every task.
    """
    query_matrix = _to_embedding_matrix(queries)
    approx_scores = query_matrix @ candidate_matrix
    is_eligible = queries["vec_id"].to_numpy()[:, None] != ids
    approx_scores[~is_eligible] = -np.inf
    kth = max(len(ids) - k, 0)
    tolerance = 1e-9 * (np.abs(query_matrix) @ np.abs(candidate_matrix).max(axis=1))
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        is_eligible & ~(approx_scores < cutoff[:, None])
    )

    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(query_matrix.T, candidate_matrix):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    order = np.lexsort((ids[candidate_idx], -scores, query_idx))
    order = order[expand_counts(np.bincount(query_idx))[1] < k]
    return query_idx[order], candidate_idx[order], scores[order]

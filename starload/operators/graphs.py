"""Graph algorithms as iterative joins. Each iteration is written to shared storage to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.files import Folder
from starload.operators.lookups import attach, lookup_by_key
from starload.operators.relational import alias_columns, union_by_name
from starload.scratch import materialize, materialize_with_count, temp_folder


def connected_components(
    input_edges_df: DataFrame, folder: Folder | None = None
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges between ``a`` and ``b``.

    The root is the component's smallest node and has no row of its own. Large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond") alternate until the graph
    is a star forest; each iteration halves long paths and never increases the edge count. Only the
    final result is retained, in ``folder`` if one is given.
    """
    oriented_df = input_edges_df.select(
        *alias_columns(node=F.greatest("a", "b"), root=F.least("a", "b"))
    )
    with temp_folder(input_edges_df.sparkSession) as checkpoint_folder:
        edges_df, edge_count = materialize_with_count(
            oriented_df.filter("node <> root").distinct(), checkpoint_folder
        )
        while not _is_star_forest(edges_df):
            next_edges_df = _small_star(_large_star(edges_df, edge_count), edge_count)
            edges_df, edge_count = materialize_with_count(
                next_edges_df, checkpoint_folder
            )
        return materialize(edges_df, folder)


def _with_min_neighbour(
    edges_df: DataFrame, node_col: str, edge_count: int
) -> DataFrame:
    """Add ``lowest``, the smallest out-neighbour of the node in ``node_col``. Hub nodes are hot keys."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    return attach(
        edges_df,
        lookup_by_key(
            F.col(node_col), min_neighbours_df, "node", {"lowest": None}, edge_count
        ),
    )


def _large_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    joined_df = _with_min_neighbour(edges_df, "root", edge_count)
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    leaf = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges_df, "node", edge_count)
        .select(*alias_columns(node=leaf, root="lowest"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        *alias_columns(links=F.count("*"), side=F.min("side"))
    )
    return degrees_df.filter("side = 0 AND links > 1").isEmpty()


def shortest_paths(
    edges_df: DataFrame, graph_keys: Sequence[str], target: str
) -> DataFrame:
    """Find the path with the fewest ``hops`` from each ``node`` to ``target`` in each graph.

    An edge goes from ``node`` to ``next`` and has a ``weight``; its reverse edge must also exist.
    The result holds the next hop (the smallest ``next`` on ties) and the ``product`` of the weights
    along the path. A single breadth-first search covers all graphs.
    """
    edges_df, _ = materialize_with_count(edges_df)
    frontier_df = edges_df.filter(F.col("next") == target).select(
        *graph_keys, "node", "next", *alias_columns(hops=F.lit(1), product="weight")
    )
    frontiers, frontier_size = [frontier_df], True
    while frontier_size:
        next_hops_df = frontier_df.select(
            *graph_keys, "hops", "product", *alias_columns(next="node")
        )
        # Edges are symmetric, so a visited neighbour must be in the current or previous frontier.
        visited_df = union_by_name(frontiers[-2:]).select(*graph_keys, "node")
        candidate = F.struct(
            "next",
            *alias_columns(
                hops=F.col("hops") + 1, product=F.col("weight") * F.col("product")
            )
        )
        frontier_df, frontier_size = materialize_with_count(
            edges_df.filter(F.col("node") != target)
            .join(next_hops_df, [*graph_keys, "next"])
            .join(visited_df, [*graph_keys, "node"], "left_anti")
            .groupBy(*graph_keys, "node")
            .agg(F.min(candidate).alias("choice"))
            .select(*graph_keys, "node", "choice.*")
        )
        frontiers.append(frontier_df)
    return union_by_name(frontiers)

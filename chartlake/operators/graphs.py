"""Graph algorithms on two-column edge tables that converge in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartlake.operators.joins import broadcast_if_small
from chartlake.session import materialize_iteration


def transitive_closure(edges_df: DataFrame) -> DataFrame:
    """Return every (`source`, `target`) pair connected by a directed path. Cycles are allowed.

    Each iteration self-joins the known paths, doubling the maximum path length covered.
    """
    paths_df = edges_df.toDF("source", "target")
    path_count = None
    while True:
        extended_df = (
            paths_df.toDF("source", "via")
            .join(paths_df.toDF("via", "target"), "via")
            .drop("via")
        )
        paths_df, new_path_count = materialize_iteration(
            paths_df.union(extended_df).distinct()
        )
        if new_path_count == path_count:
            return paths_df
        path_count = new_path_count


def _build_simple_graph(edges_df: DataFrame) -> tuple[DataFrame, int]:
    normalized_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_iteration(normalized_df.distinct())


def _build_contraction_mapping(graph_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a representative, returned in `name`.

    The representative is reached in three hops, each to the node with the lowest hash among the
    current node and its neighbours.
    """
    candidates_df = graph_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    min_hash_node = expr(
        f"min(struct(xxhash64({seed}, choice), choice)).choice AS name"
    )
    mapping_df = next_hop_df = broadcast_if_small(
        candidates_df.groupBy("node").agg(min_hash_node)
    )
    for _ in range(2):
        mapping_df = (
            mapping_df.toDF("node", "via")
            .join(next_hop_df.toDF("via", "name"), "via")
            .drop("via")
        )
    return broadcast_if_small(mapping_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to a nearby representative with a low hash. This removes a constant fraction of the nodes
    regardless of graph topology, so successive iterations get cheaper.
    """
    graph_df, edge_count = _build_simple_graph(edges_df.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while edge_count:
        mapping_df = _build_contraction_mapping(graph_df, seed=len(mappings))
        mappings.append(mapping_df)
        graph_df, edge_count = _build_simple_graph(
            graph_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
        )

    labels_df = (mappings.pop() if mappings else graph_df).toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = mapping_df.join(
            labels_df.toDF("name", "component"), "name", "left"
        ).selectExpr("node", "coalesce(component, name) AS component")
    return labels_df

"""Connected components of a sparse graph, with map-side contraction before any shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from chartlake.operators.graphs import connected_components
from chartlake.session import materialize_iteration, scratch_table


def label_components(edges_df: DataFrame, task_links: int = 250_000) -> DataFrame:
    """Label each `node` in a two-column edge list with a `component`, the id of a member node.

    Each task contracts about `task_links` edges at a time. Only nodes assigned different roots in
    different chunks need the global iterations, which are the expensive step.
    """
    edges_df, edge_count = materialize_iteration(edges_df)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield _find_roots(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_roots(pa.concat_batches(buffer))

    local_roots_df = scratch_table(
        edges_df.coalesce(edge_count // task_links + 1)
        .mapInArrow(contract_edges, "node long, root long")
        .withColumn("first_root", F.min("root").over(Window.partitionBy("node")))
    )
    components_df = connected_components(local_roots_df.select("root", "first_root"))
    return (
        local_roots_df.select("node", "first_root")
        .distinct()
        .join(components_df.toDF("first_root", "component"), "first_root", "left")
        .select("node", coalesce("component", "first_root").alias("component"))
    )


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    (src, dst), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})

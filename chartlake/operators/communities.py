"""Detect communities of condition codes by maximising the modularity of the comorbidity graph.

Implements the Louvain method (Blondel et al., 2008) with joins and aggregations. All nodes evaluate
moves in parallel, but only a random half move in each iteration, so neighbours do not oscillate.
On convergence, each community is contracted into a node and the search repeats on the new graph.
Several trials run in the same Spark jobs, and the one with the highest modularity is kept.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chartlake.operators.comorbidity import (
    MIN_SHARED_PATIENTS,
    collect_code_sets,
    count_patients_per_pair,
)
from chartlake.operators.selections import active_codes
from chartlake.session import scratch_table


def comorbidity_communities(
    conditions: DataFrame,
    min_patients: int = MIN_SHARED_PATIENTS,
    num_trials: int = 4,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return the `strength` (weighted degree) and `community` of each code that has an edge.

    Each community is labelled with its smallest code. The search stops when the total modularity
    gain of all possible moves falls below `tolerance`.
    """
    edges = scratch_table(
        count_patients_per_pair(
            collect_code_sets(active_codes(conditions)), min_patients
        ).selectExpr(
            "stack(2, code_a, code_b, code_b, code_a) AS (a, b)",
            "pair_patients AS weight",
        )
    )
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    codes = edges.groupBy(col("a").alias("code")).agg(F.sum("weight").alias("strength"))

    # Nodes are keyed by (trial, code), so the trials are disjoint subgraphs of one graph.
    trial_sql = f"explode(sequence(1, {num_trials})) AS trial"
    node_sql = "struct(trial, {} AS code) AS {}".format
    members = codes.selectExpr("*", trial_sql).selectExpr(
        *codes.columns, node_sql("code", "node")
    )
    trial_edges = edges.selectExpr("*", trial_sql).selectExpr(
        node_sql("a", "a"), node_sql("b", "b"), f"weight / {total_weight} AS weight"
    )
    seeds, improved = count(), True
    while improved:
        communities, improved = _move_nodes(trial_edges, seeds, num_trials * tolerance)
        members = _map_to_communities(members, "node", communities)
        contracted = _map_to_communities(
            _map_to_communities(trial_edges, "a", communities), "b", communities
        )
        trial_edges = scratch_table(
            contracted.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )

    members = members.filter(
        col("node.trial") == _select_best_trial(trial_edges).scalar()
    )
    labels = members.groupBy("node").agg(F.min("code").alias("community"))
    return members.join(labels, "node").select("code", "strength", "community")


def _move_nodes(
    edges: DataFrame, seeds: Iterator[int], min_gain: float
) -> tuple[DataFrame, bool]:
    """Move nodes between communities until the total available gain is at most `min_gain`.

    Return each `node` with its community (`family`), and whether any iteration exceeded `min_gain`.
    """
    nodes = edges.groupBy(col("a").alias("node")).agg(F.sum("weight").alias("share"))
    nodes = nodes.withColumn("family", col("node"))
    improved = False
    while True:
        gain_metric = Observation()
        best_moves = _find_best_moves(edges, nodes).observe(
            gain_metric, F.sum("gain").alias("gain")
        )
        should_move = f"gain > 0 AND xxhash64({next(seeds)}, node) < 0"
        nodes = scratch_table(
            best_moves.selectExpr(
                "node", "share", f"if({should_move}, target, family) AS family"
            )
        )
        if (gain_metric.get["gain"] or 0) <= min_gain:
            return nodes.select("node", "family"), improved
        improved = True


def _find_best_moves(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find each node's best `target` community and the modularity `gain` of moving there."""
    current_communities = nodes.selectExpr("node", "family", "0D")
    target_weights = (
        _map_to_communities(edges.filter("a <> b"), "b", nodes.select("node", "family"))
        .selectExpr("a AS node", "b AS target", "weight")
        .union(current_communities)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    community_totals = nodes.groupBy(col("family").alias("target")).agg(
        F.sum("share").alias("held")
    )
    return (
        target_weights.join(community_totals, "target")
        .join(nodes, "node")
        .withColumn(
            "fit", expr("weight - share * (held - if(target = family, share, 0))")
        )
        .groupBy("node", "share", "family")
        .agg(
            expr("max(struct(round(fit, 12) AS fit, target)) AS best"),
            expr("max(round(fit, 12)) FILTER (WHERE target = family) AS at_home"),
        )
        .selectExpr(
            "node", "share", "family", "best.target", "2 * (best.fit - at_home) AS gain"
        )
    )


def _map_to_communities(
    df: DataFrame, column: str, communities: DataFrame
) -> DataFrame:
    joined = df.join(communities.toDF(column, "renamed"), column)
    return joined.drop(column).withColumnRenamed("renamed", column)


def _select_best_trial(edges: DataFrame) -> DataFrame:
    modularity_term = expr("sum(if(a = b, weight, 0)) - pow(sum(weight), 2) AS part")
    by_trial = edges.groupBy("a").agg(modularity_term).groupBy("a.trial")
    modularity = by_trial.agg(F.round(F.sum("part"), 9).alias("modularity"))
    return modularity.selectExpr("max(struct(modularity, trial)).trial")

"""Exact linking of matching members within groups, without materializing all pairs.

Only enough edges to span each connected component are emitted, and members that are already
connected are not compared. A group that is too large for one task takes three passes:

1. Hash-partition the group into blocks and link each block locally to identify its hubs.
2. Replicate the top hubs to every block. Members that connect to the top-ranked hub are resolved
   in time linear in the group size, even if many duplicates match only their original and not
   each other.
3. Compare the remaining unmatched members with the whole group, one pair of blocks at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from chartlake.llm.arrays import MAX_SLICE_BYTES, iter_sorted_groups
from chartlake.session import materialize_iteration, scratch_table

# Takes a block and returns a predicate that compares one member with many, by row index.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_MAX_HUBS = 8


def spanning_links(members: DataFrame, matcher: Matcher, load: Column) -> DataFrame:
    """Return edges (`node`, `root`) with the same components as all matching pairs within groups.

    `members` is a materialized table of distinct numeric (`group`, `node`) pairs, plus the columns
    the matcher reads. `load` is the fraction of a block's capacity that a member uses.
    """
    payload_columns = [
        name for name in members.columns if name not in ("group", "node")
    ]
    members = members.withColumn("load", least(load, lit(1.0)))
    block_counts = members.groupBy("group").agg(_required_block_count("load", "blocks"))
    large_groups, large_group_count = materialize_iteration(
        block_counts.filter("blocks > 1")
    )

    block_id = expr("coalesce(pmod(xxhash64(node, group), blocks), 0)")
    partitioned = members.join(large_groups, "group", "left").withColumn(
        "block", block_id
    )
    # Members of large groups keep their payload for later passes; other groups need only edges.
    in_large_group = isnotnull("blocks")
    local_links = scratch_table(
        _apply_per_block(partitioned, lambda block: _link_locally(block, matcher))
        .filter(in_large_group | (col("node") != col("root")))
        .withColumns(
            {name: when(in_large_group, col(name)) for name in payload_columns}
        )
    )
    if large_group_count == 0:
        return _select_links(local_links)

    with_hubs = _replicate_hubs(local_links.filter(in_large_group), members.columns)
    hub_links = scratch_table(
        _apply_per_block(with_hubs, lambda block: _link_to_hubs(block, matcher))
    )
    block_pairs = _expand_block_pairs(
        hub_links.filter("hub = 0").select(*members.columns, "stray")
    )
    remaining_links = _apply_per_block(
        block_pairs, lambda block: _link_unmatched(block, matcher)
    )
    return (
        _select_links(local_links)
        .union(_select_links(hub_links))
        .union(_select_links(remaining_links))
    )


def _select_links(df: DataFrame) -> DataFrame:
    return df.filter("node <> root").select("node", "root")


def _replicate_hubs(members: DataFrame, columns: list[str]) -> DataFrame:
    """Copy the top hubs to every block, ranked from 1 in `hub`. Original rows get `hub` 0."""
    hub_window = Window.partitionBy("group").orderBy(desc("following"), "node")
    replicas = (
        members.filter("following > 1")
        .withColumn("hub", row_number().over(hub_window))
        .filter(col("hub") <= _MAX_HUBS)
        .selectExpr(*columns, "explode(sequence(0, blocks - 1))", "hub")
    )
    return members.selectExpr(*columns, "block", "0 AS hub").union(replicas)


def _required_block_count(load_expr: str, alias: str) -> Column:
    """Compute the block count for a load, summing as a decimal so retries are deterministic."""
    return expr(
        f"CAST(ceil(sum(CAST({load_expr} AS decimal(18, 9)))) AS long) AS {alias}"
    )


def _expand_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members across their group's block pairs that include an unmatched block."""
    block_counts = members.groupBy("group").agg(
        _required_block_count("if(stray, load, 0)", "stray_blocks"),
        _required_block_count("if(stray, 0, load)", "core_blocks"),
    )
    own_block_expr = """if(stray, pmod(xxhash64(group, node), stray_blocks),
                stray_blocks + pmod(xxhash64(group, node), core_blocks))"""
    partner_blocks_expr = (
        "explode(sequence(0, stray_blocks + if(stray, core_blocks, 0) - 1))"
    )
    pair_id_expr = "least(own, partner) * (stray_blocks + core_blocks) + greatest(own, partner) AS block"
    return (
        members.join(scratch_table(block_counts.filter("stray_blocks > 0")), "group")
        .withColumn("own", expr(own_block_expr))
        .withColumn("partner", expr(partner_blocks_expr))
        .filter("own <> partner")
        .selectExpr(
            *members.drop("stray").columns, "NOT stray AS settled", pair_id_expr
        )
    )


def _apply_per_block(
    members: DataFrame,
    link_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Apply `link_fn` to every block and append its results to each member.

    Adds `root`, `following` (the number of members rooted at this one) and `stray` (whether the
    member is unmatched).
    """

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, results, buffered_bytes = [], [], 0
        for _, parts in iter_sorted_groups(batches, ["group", "block"]):
            blocks.append(block := pa.concat_batches(list(parts)))
            roots, is_unmatched = link_fn(block)
            component_sizes = np.bincount(roots, minlength=len(block))
            results.append(
                (block["node"].to_numpy()[roots], component_sizes, is_unmatched)
            )
            buffered_bytes += block.get_total_buffer_size()
            if buffered_bytes >= MAX_SLICE_BYTES:
                yield _to_record_batch(blocks, results)
                blocks, results, buffered_bytes = [], [], 0
        if blocks:
            yield _to_record_batch(blocks, results)

    result_fields = StructType.fromDDL("root long, following long, stray boolean")
    sorted_members = members.repartition("group", "block").sortWithinPartitions(
        "group", "block", "node"
    )
    return sorted_members.mapInArrow(
        link_blocks, StructType([*members.schema, *result_fields])
    )


def _to_record_batch(
    blocks: list[pa.RecordBatch], results: list[tuple]
) -> pa.RecordBatch:
    members = pa.concat_batches(blocks)
    result_columns = map(np.concatenate, zip(*results, strict=True))
    names = [*members.column_names, "root", "following", "stray"]
    return pa.record_batch([*members.columns, *result_columns], names)


def _find_component_hubs(
    block: pa.RecordBatch, matcher: Matcher, seeds: np.ndarray
) -> np.ndarray:
    """Return each member's component hub: the member that discovered the most others.

    The traversal starts from `seeds`, which are treated as one component without being compared.
    """
    matches = matcher(block)
    indices = np.arange(len(block))
    components = indices.copy()
    match_counts = np.zeros(len(block), np.int64)
    components[seeds] = seeds[:1]
    frontier = seeds.tolist()
    unvisited = np.delete(indices, seeds)
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        member = frontier.pop()
        is_match = matches(member, unvisited)
        components[unvisited[is_match]], match_counts[member] = components[
            member
        ], np.count_nonzero(is_match)
        frontier += unvisited[is_match].tolist()
        unvisited = unvisited[~is_match]
    hub_keys = np.zeros(len(block), np.int64)
    np.maximum.at(hub_keys, components, match_counts * len(block) + indices)
    return hub_keys[components] % len(block)


def _link_locally(
    block: pa.RecordBatch, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    return _find_component_hubs(block, matcher, np.array([0])), np.zeros(
        len(block), bool
    )


def _link_to_hubs(
    block: pa.RecordBatch, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    top_hub = np.flatnonzero(block["hub"].to_numpy() == 1)
    roots = _find_component_hubs(block, matcher, top_hub)
    return roots, ~np.isin(roots, roots[top_hub])


def _link_unmatched(
    block: pa.RecordBatch, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    resolved = np.flatnonzero(block["settled"].to_numpy(zero_copy_only=False))
    roots = _find_component_hubs(block, matcher, resolved)
    # Resolved members need no more edges, but each newly connected member needs one to any of them.
    roots[np.isin(roots, roots[resolved[:1]])] = resolved[:1]
    roots[resolved] = resolved
    return roots, np.zeros(len(block), bool)

"""Pair generation for co-occurrence counts and covariances.

A self-join on the group key would shuffle every pair and put all pairs of a large group in one
task. Instead, each group is a sorted array whose pair matrix is split into tiles. Identical tiles
are deduplicated with a count, the tiles of a large group are distributed across tasks, and each
tile's pairs feed directly into a partial aggregate, so only tiles and partial sums are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

TILE_SIZE = 32


def generate_tiled_pairs(
    groups_df: DataFrame, items_column: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return rows (`a`, `b`, `copies`) where `a` precedes `b` in the `items_column` array.

    Aggregate the result immediately to avoid shuffling individual pairs.
    """
    tile_starts = f"sequence(1, size({items_column}), {tile_size})"
    tiles_df = (
        groups_df.filter(f"size({items_column}) > 1")
        .selectExpr(
            f"transform({tile_starts}, i -> slice({items_column}, i, {tile_size})) AS strips"
        )
        .selectExpr("strips", "posexplode(strips) AS (strip, down)")
        .selectExpr(
            "down",
            "posexplode(slice(strips, strip + 1, size(strips))) AS (shift, across)",
        )
        .groupBy("down", expr("if(shift = 0, NULL, across) AS across"))
        .agg(count("*").alias("copies"))
    )
    # Diagonal tiles have a null `across` and emit only their upper triangle.
    return tiles_df.selectExpr("*", "posexplode(down) AS (row, a)").selectExpr(
        "a",
        "explode(coalesce(across, slice(down, row + 2, size(down)))) AS b",
        "copies",
    )

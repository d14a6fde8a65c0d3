"""Approximate nearest-neighbor search over patients' active conditions, by Jaccard similarity.

The search runs on distinct code sets. In each band, sets are bucketed by progressively longer
MinHash prefixes until a bucket holds at most `MAX_BUCKET_SIZE` sets (LSH Forest; Bawa, Condie and
Ganesan, 2005). Each set is compared with every member of that bucket and paired with the best
match. Oversized ancestor buckets also contribute their smallest set, which has the fewest codes
that could differ. The number of candidate pairs is therefore roughly linear in the number of sets.

Each pass shuffles a set once per band into a block of bounded size, and all buckets nested in that
block are searched locally.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from chartlake.operators.bucket_search import (
    MAX_BUCKET_SIZE,
    PASSTHROUGH_COLUMNS,
    search_batches,
)
from chartlake.operators.comorbidity import collect_code_sets
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.selections import active_codes
from chartlake.session import (
    materialize_iteration,
    scratch_table,
    choose_partition_count,
)

MIN_SIMILARITY = 0.5
BLOCK_FACTOR = 64

_DIGEST = "xxhash64(sort_array(hashes)) AS digest"


def similar_patients(
    conditions: DataFrame, num_bands: int = 64, depth: int = 6
) -> DataFrame:
    """Match each patient with two or more codes to a neighbor that meets `MIN_SIMILARITY`, if any.

    The reported `similarity` is exact, but the search is approximate: raising `num_bands` improves
    recall. Each pass splits oversized buckets using up to `depth` additional hashes.
    """
    patients = scratch_table(
        collect_code_sets(active_codes(conditions)).filter("size(codes) > 1")
    )
    # Numeric IDs are much smaller than patient IDs and sort the same way, preserving tie-breaks.
    code_sets = scratch_table(
        patients.groupBy("codes")
        .agg(
            F.min("patient_id").alias("first_id"), F.max("patient_id").alias("last_id")
        )
        .filter("first_id IS NOT NULL")
        .orderBy("first_id")
        .withColumn("set_id", monotonically_increasing_id())
    )
    scored_pairs = (
        candidate_pairs(code_sets, num_bands, depth, name="first_id")
        .join(code_sets.select("set_id", "codes"), "set_id")
        .join(code_sets.selectExpr("set_id AS partner", "codes AS other"), "partner")
        .withColumn("shared", expr("size(array_intersect(codes, other))"))
        .selectExpr(
            "stack(2, set_id, partner, partner, set_id) AS (set_id, partner)",
            "shared / (size(codes) + size(other) - shared) AS similarity",
        )
    )
    nearest_neighbors = (
        scored_pairs.filter(f"similarity >= {MIN_SIMILARITY}")
        .groupBy("set_id")
        .agg(expr("max(struct(similarity, partner)) AS best"))
        .select("set_id", "best.*")
        .join(code_sets.selectExpr("set_id AS partner", "first_id"), "partner")
        .selectExpr("set_id", "first_id AS partner", "similarity")
    )
    exact_matches = code_sets.filter("first_id < last_id").selectExpr(
        "set_id", "last_id", "1D"
    )
    best_matches = (
        nearest_neighbors.union(exact_matches)
        .groupBy("set_id")
        .agg(expr("max(struct(similarity, partner)) AS best"))
    )
    return patients.join(best_matches.join(code_sets, "set_id"), "codes").selectExpr(
        "patient_id",
        "if(patient_id = first_id, best.partner, first_id) AS similar_id",
        "best.similarity",
    )


def candidate_pairs(
    code_sets: DataFrame, num_bands: int, depth: int, name: str = "set_id"
) -> DataFrame:
    """Generate distinct (`set_id`, `partner`) candidate pairs. `code_sets` must be deduplicated.

    Ties between equally small sets are broken by a per-band hash of the column given by `name`.
    """
    hashed = code_sets.selectExpr(
        "set_id",
        f"{name} AS name",
        "transform(codes, code -> xxhash64(code)) AS hashes",
    )
    spark = code_sets.sparkSession
    num_pending = code_sets.count() * num_bands
    num_partitions = choose_partition_count(spark, num_pending)
    pending = hashed.repartition(num_partitions, "set_id").selectExpr(
        "*", f"explode(sequence(1, {num_bands})) AS band", "0L AS bucket"
    )
    pairs = []
    for start_level in count(0, depth):
        levels = range(start_level, start_level + depth)
        blocks = _assign_blocks(pending, levels).repartition(
            choose_partition_count(spark, num_pending), "block"
        )
        search_results = scratch_table(_search_blocks(blocks))
        pairs.append(
            search_results.selectExpr("set_id", "explode(partners) AS partner")
        )
        pairs.append(_pair_across_blocks(search_results))
        unresolved, num_pending = materialize_iteration(
            search_results.filter("crowd IS NOT NULL").select("set_id", "crowd.*")
        )
        if not num_pending:
            break
        pending = unresolved.join(hashed, "set_id")
    candidates = reduce(DataFrame.union, pairs).filter("set_id <> partner")
    return candidates.repartition(num_partitions, "set_id").distinct()


def _with_buckets(pending: DataFrame, levels: range) -> DataFrame:
    """Add a `bucket_<level>` column for each of `levels` to every (set, band) row."""
    format_minhash = "array_min(transform(hashes, code -> xxhash64(code, band, {0}))) AS min_{0}".format
    minhash_columns = [f"min_{level}" for level in levels]
    return pending.selectExpr("*", *map(format_minhash, levels)).selectExpr(
        *pending.columns,
        *(
            f"xxhash64(bucket, {', '.join(minhash_columns[:prefix_length])}) AS bucket_{level}"
            for prefix_length, level in enumerate(levels, 1)
        ),
    )


def _assign_blocks(pending: DataFrame, levels: range) -> DataFrame:
    """Assign each (set, band) row a `block`: its first bucket that is small enough for one task.

    `wide_levels` counts the preceding buckets, which are oversized even in a 1-in-`BLOCK_FACTOR`
    sample. Block assignment only affects partitioning, never the search results.
    """
    buckets_sql = ", ".join(f"bucket_{level}" for level in levels)
    sampled = pending.filter(f"pmod(xxhash64(set_id, band), {BLOCK_FACTOR}) = 0")
    wide_buckets = broadcast_if_small(
        _with_buckets(sampled, levels)
        .selectExpr(_DIGEST, f"explode(array({buckets_sql})) AS bucket")
        .groupBy("bucket")
        .agg(
            expr(
                f"min(digest) < max(digest) AND count(*) > {MAX_BUCKET_SIZE} AS crowded"
            )
        )
        .filter("crowded")
        .select("bucket")
    )
    bucketed = _with_buckets(pending, levels)
    for level in levels:
        wide_flags = wide_buckets.selectExpr(
            f"bucket AS bucket_{level}", f"1 AS wide_{level}"
        )
        bucketed = bucketed.join(wide_flags, f"bucket_{level}", "left")
    wide_levels_sql = " + ".join(f"coalesce(wide_{level}, 0)" for level in levels)
    return bucketed.selectExpr(
        "set_id",
        "hashes",
        "band",
        "hash(name, band) AS draw",
        f"array({buckets_sql}) AS buckets",
        f"{wide_levels_sql} AS wide_levels",
    ).selectExpr(
        "*", "coalesce(get(buckets, wide_levels), xxhash64(set_id, band)) AS block"
    )


def _search_blocks(blocks: DataFrame) -> DataFrame:
    """Find in-block `partners` per (set, band). `crowd` holds its bucket if still oversized."""
    output_template = blocks.selectExpr(
        *PASSTHROUGH_COLUMNS,
        "array(set_id, NULL) AS partners",
        "true AS crowded",
        "0 AS least_size",
    )
    return (
        blocks.sortWithinPartitions("block", "buckets")
        .selectExpr("*", _DIGEST)
        .mapInArrow(search_batches, output_template.schema.toNullable())
        .selectExpr(
            "set_id",
            "array_distinct(partners) AS partners",
            "if(crowded, struct(band, element_at(buckets, -1) AS bucket), NULL) AS crowd",
            "slice(buckets, 1, wide_levels) AS wide_buckets",
            "if(least_size IS NULL, NULL, struct(least_size, draw, set_id)) AS smallest_in_block",
        )
    )


def _pair_across_blocks(search_results: DataFrame) -> DataFrame:
    """Pair the members of each bucket that spans several blocks with its smallest set."""
    members = search_results.selectExpr(
        "set_id", "smallest_in_block", "explode(wide_buckets) AS bucket"
    )
    smallest_sets = (
        members.filter("smallest_in_block IS NOT NULL")
        .groupBy("bucket")
        .agg(expr("min(smallest_in_block).set_id AS partner"))
    )
    return members.join(broadcast_if_small(smallest_sets), "bucket").select(
        "set_id", "partner"
    )

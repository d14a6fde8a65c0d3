"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing."""

import heapq
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    octet_length,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from chartlake.llm.expressions import hash_fraction, or_empty
from chartlake.session import create_local_df

ROW_OVERHEAD_BYTES = 16


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus the per-row overhead."""
    return octet_length(or_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def difference(weights: Mapping[int, int], num_bins: int) -> list[list[int]]:
    """Partition the keys of `weights` into at most `num_bins` lists of nearly equal weight.

    Each key starts as its own partial partition. The two partitions with the largest weight spread
    are merged, pairing the heaviest bin of one with the lightest of the other, until one remains.
    Partitions store only their non-empty bins, as (weight, keys), in descending order of weight.
    """
    heap = [(-weight, key, [(weight, [key])]) for key, weight in weights.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, key, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The heaviest bins of each side pair with the other side's empty bins, so are unchanged.
        left_split = num_bins - len(right)
        right_split = num_bins - len(left)
        pairs = zip(left[left_split:], reversed(right[right_split:]), strict=True)
        merged = [(a + b, a_keys + b_keys) for (a, a_keys), (b, b_keys) in pairs]
        merged = sorted(
            left[:left_split] + right[:right_split] + merged,
            key=lambda entry: -entry[0],
        )
        min_weight = merged[-1][0] if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_weight - merged[0][0], key, merged))
    return [keys for _, keys in heap[0][2]] if heap else []


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    num_buckets: int = 65_536,
    lane_rows: int = 100_000,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based index in that shard.

    Rows with the same `group_key` share a shard. Groups are first hashed into at most `num_buckets`
    indivisible buckets, which bounds the size of the differencing input and of the broadcast
    assignment. Use a few hundred buckets per shard. If a group exceeds the average shard size, its
    bucket gets a dedicated shard. Slots are numbered in sub-partitions of about `lane_rows` rows,
    so that no task sorts an entire shard or group.

    Null group keys form one group, and a null size counts as 0. Every row gets its own slot,
    including duplicates and rows with a null `doc_id`. With fewer groups than shards, the last
    shards are empty. Empty input produces empty output.
    """
    if not 0 < num_shards <= num_buckets:
        raise ValueError(
            "There must be at least one shard, and at least as many bundles."
        )
    # The square root varies bucket weights down to nearly zero, which helps differencing balance.
    bucket = floor(sqrt(hash_fraction(group_key)) * num_buckets)
    bucketed = df.select(
        struct("*").alias("row"), bucket.alias("bundle"), size.alias("size")
    )
    bucket_totals = (
        bucketed.groupBy("bundle").agg(F.sum("size"), F.count("*")).collect()
    )

    shard_buckets = difference(
        {key: weight or 0 for key, weight, _ in bucket_totals}, num_shards
    )
    shard_by_bucket = {
        key: shard for shard, keys in enumerate(shard_buckets) for key in keys
    }
    row_counts = Counter()
    for key, _, count in bucket_totals:
        row_counts[shard_by_bucket[key]] += count
    assignments = create_local_df(
        df.sparkSession,
        [
            (key, shard, -(-row_counts[shard] // lane_rows))
            for key, shard in shard_by_bucket.items()
        ],
        "bundle long, shard int, lanes long",
    )
    assigned = _assign_slots(bucketed.join(broadcast(assignments), "bundle"))
    result = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned.select(result.alias("row")).select("row.*")


def _assign_slots(df: DataFrame) -> DataFrame:
    df = df.withColumn("lane", pmod(xxhash64("row.doc_id", "bundle"), "lanes"))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = df.groupBy("shard", "lane").count()
    offsets = offsets.select(
        "shard", "lane", (cumulative_count - col("count")).alias("first_slot")
    )
    slot_window = Window.partitionBy("shard", "lane").orderBy(
        "row.doc_id", "bundle", "size"
    )
    slot = col("first_slot") + row_number().over(slot_window) - 1
    return df.join(offsets, ["shard", "lane"]).withColumn("slot", slot)


def write_shards(documents: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write Parquet partitioned by `shard` to a new `output_dir`, keeping identical texts together."""
    assigned = assign_shards(documents, num_shards, stored_size("text"), col("text"))
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )

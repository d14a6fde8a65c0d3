"""Executor-side search over the blocks of code sets partitioned by `similarity`.

Input rows are sorted by `block` and then `buckets`, so rows in the same bucket are contiguous.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BUCKET_SIZE = 32
PASSTHROUGH_COLUMNS = ("set_id", "band", "draw", "buckets", "wide_levels")


def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search complete blocks, buffering each batch's last block as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        blocks = rows["block"].to_numpy()
        last_block_start = int(np.searchsorted(blocks, blocks[-1]))
        if last_block_start:
            yield _search_buckets(rows[:last_block_start])
        pending = [rows[last_block_start:]]
    yield from map(_search_buckets, pending)


def _search_buckets(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Find each row's `partners`, and flag it as `crowded` if its last bucket is still oversized.

    `least_size` holds the size of each block's smallest set and is null for other rows. A bucket
    is uniform if no hash can distinguish its members, for example when it has only one.
    """
    block, digest, draw, wide_levels = (
        rows[name].to_numpy() for name in ("block", "digest", "draw", "wide_levels")
    )
    ids = pc.rank(rows["set_id"]).to_numpy().astype(np.int32)
    sizes = rows["hashes"].value_lengths().to_numpy()
    size_order = np.lexsort((ids, draw, sizes))
    size_ranks = np.argsort(size_order)
    row_idx = np.arange(len(rows))

    def find_smallest(starts: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
        return size_order[np.minimum.reduceat(size_ranks, starts)][run_ids]

    is_oversized = np.ones(len(rows), bool)
    bucket_start = row_idx
    partners = []
    buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
    for level, bucket in enumerate(buckets.T):
        starts, run_ids = _find_runs(block, bucket)
        is_eligible = wide_levels <= level
        is_uniform = (
            np.minimum.reduceat(digest, starts) == np.maximum.reduceat(digest, starts)
        )[run_ids]
        is_small = (
            is_eligible
            & ~is_uniform
            & (np.bincount(run_ids) <= MAX_BUCKET_SIZE)[run_ids]
        )
        partners.append(
            np.where(is_eligible & ~is_small, find_smallest(starts, run_ids), row_idx)
        )
        bucket_start = np.where(is_oversized & is_small, starts[run_ids], bucket_start)
        is_oversized &= ~(is_small | is_eligible & is_uniform)
    partners = np.column_stack(
        [*partners, _find_most_similar(rows["hashes"], sizes, ids, bucket_start)]
    )
    is_other_row = partners != row_idx[:, None]
    offsets = np.append(0, np.cumsum(is_other_row.sum(axis=1))).astype(np.int32)
    result_columns = {
        "partners": pa.ListArray.from_arrays(
            offsets, rows["set_id"].take(partners[is_other_row])
        ),
        "crowded": is_oversized,
        "least_size": pa.array(
            sizes, pa.int32(), mask=find_smallest(*_find_runs(block)) != row_idx
        ),
    }
    return pa.record_batch(
        {name: rows[name] for name in PASSTHROUGH_COLUMNS} | result_columns
    )


def _find_most_similar(
    hashes: pa.ListArray, sizes: np.ndarray, ids: np.ndarray, bucket_start: np.ndarray
) -> np.ndarray:
    """Return the index of each row's nearest neighbour in its bucket, or its own index if none."""
    row_idx = np.arange(len(sizes))
    code_rows = np.repeat(row_idx, sizes)
    codes = hashes.flatten().to_numpy()
    order = np.lexsort((bucket_start[code_rows], codes))
    starts, run_ids = _find_runs(codes[order], bucket_start[code_rows[order]])
    # Build a bitmask per bucket and code, with one bit set for each member that has the code.
    row_bits = np.left_shift(1, row_idx - bucket_start).astype(
        f"<u{MAX_BUCKET_SIZE // 8}"
    )
    bitmasks = np.empty(len(codes), row_bits.dtype)
    bitmasks[order] = np.bitwise_or.reduceat(row_bits[code_rows[order]], starts)[
        run_ids
    ]
    has_code = np.unpackbits(bitmasks.view(np.uint8), bitorder="little").reshape(
        -1, MAX_BUCKET_SIZE
    )
    overlap = np.add.reduceat(has_code, np.cumsum(sizes) - sizes, dtype=np.int32)

    bucket_sizes = np.bincount(bucket_start)[bucket_start]
    offsets = np.arange(MAX_BUCKET_SIZE)
    other_idx = np.where(
        offsets < bucket_sizes[:, None],
        bucket_start[:, None] + offsets,
        row_idx[:, None],
    )
    # This ratio gives the same ordering as Jaccard similarity. Break ties by the highest id.
    scores = np.where(
        other_idx == row_idx[:, None], -1, overlap / (sizes[:, None] + sizes[other_idx])
    )
    is_best = scores == scores.max(axis=1, keepdims=True)
    return other_idx[row_idx, np.where(is_best, ids[other_idx], 0).argmax(axis=1)]


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal consecutive rows, and each row's run id."""
    is_start = np.append(
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1

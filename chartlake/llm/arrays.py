"""Small helpers for tasks that work on Arrow batches with numpy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 2 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`. The offsets count elements of `data`, whatever their size."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices_by_size(
    values: pa.Array, limit: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive slices of whole values that exceed `limit` bytes by at most their last value."""
    starts = flatten_bytes(values)[1][:-1]
    cuts = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(values)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads each bit (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """An order-sensitive hash of each of the non-empty sequences that `values` is made of."""
    places = concat_ranges(1, lengths).view(np.uint64)
    return np.add.reduceat(
        mix64(values + places * GOLDEN_RATIO), lengths_to_offsets(lengths)[:-1]
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream each group of a partition that is sorted by `keys`, which are non-null integers."""

    def parts() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
                yield tuple(values[start].tolist()), batch[start:stop]

    for key, group in groupby(parts(), lambda part: part[0]):
        yield key, (batch for _, batch in group)

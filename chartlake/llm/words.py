"""Batch word tokenization and hashing for the operators that compare documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartlake.llm.arrays import (
    GOLDEN_RATIO,
    flatten_bytes,
    hash_sequences,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` has words `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and compute a 64-bit hash of each word, ignoring ASCII case."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_words(data, starts, ends)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    lowercased = np.concatenate([data + is_upper * np.uint8(32), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    block_sizes = np.minimum(np.repeat(ends, block_counts) - block_starts, 8)
    blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[block_sizes]
    return hash_sequences(blocks, block_counts) + (ends - starts).view(np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO
        window_hashes += hashes[offset : offset + count]
    return mix64(window_hashes)

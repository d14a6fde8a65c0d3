"""Split texts into the pre-tokens that byte-level BPE encodes independently.

A pre-token is an English contraction; a run of letters, digits or other symbols, including its
leading space; or whitespace. The rules are vectorized over all bytes in a batch.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from chartlake.llm.arrays import concat_ranges

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Finds pre-token boundaries. Each of the `special_tokens` is always a separate pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known = np.zeros(0, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using `tokenizers`, whose Unicode version differs from Python's."""
        pad_length = int(code_points.max(initial=0)) + 1 - len(self._known)
        self._known = np.pad(self._known, (0, max(pad_length, 0)))
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._known[code_points] == _UNKNOWN]):
            probes = ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._known[code_point] = next(matches, _BLANK)
        return self._known[code_points]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds_of(np.arange(256))[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries in concatenated UTF-8 texts."""
        spans = [match.span() for match in self._special.finditer(data.data)]
        special_start, special_end = np.array(spans, np.int64).reshape(-1, 2).T
        next_text_start = text_offsets[
            np.searchsorted(text_offsets, special_start, "right")
        ]
        in_one_text = special_end <= next_text_start
        special_start = special_start[in_one_text]
        special_end = special_end[in_one_text]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([text_offsets, special_start, special_end])] = (
            True
        )

        char_classes = self._byte_kinds(data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )

        # Split off the last whitespace character before text; a space prefixes the next pre-token.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        while (is_continuation_byte := (data[last_whitespace] & 0xC0) == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + shift]]
                matches = matches[data[matches + shift] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        is_start[concat_ranges(special_start + 1, special_end - special_start - 1)] = (
            False
        )
        return np.flatnonzero(is_start)

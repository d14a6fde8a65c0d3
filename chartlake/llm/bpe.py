"""Byte-level BPE by dynamic programming over prefixes, matching the `tokenizers` library's ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone gives the same two tokens. Every prefix of a pre-token
therefore has a unique last token: the suffix that is compatible with the last token of the
preceding bytes. An Aho-Corasick automaton enumerates the suffixes, and backtracking gives the ids.

Ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from chartlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices_by_size,
)
from chartlake.llm.pretokens import PreTokenizer

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokens up to this length are vectorized, one byte per numpy step. The few longer ones are
# encoded individually.
_MAX_VECTORIZED_BYTES = 24
_PAIR_CACHE_SIZE = 1_000_003


def _byte_alphabet() -> dict[int, int]:
    """Map each code point used in a vocabulary file to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class BytePairCodec:
    """BPE encoder and decoder for one tokenizer file.

    The lookup tables depend only on the vocabulary and take a few MB for 50,000 tokens.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        """Load the tokenizer at `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        spec = json.loads(path.read_bytes())
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        regular_tokens = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token_id not in special_tokens.values()
        }
        id_to_token = {
            token_id: token
            for token, token_id in (regular_tokens | special_tokens).items()
        }
        self._size = max(id_to_token) + 1
        # Unknown ids map to an empty sentinel entry after the last id.
        token_bytes = [
            id_to_token.get(token_id, b"") for token_id in range(self._size + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._length = np.array(list(map(len, token_bytes)))
        self._special = special_tokens
        self._splitter = PreTokenizer(special_tokens)
        self._index_merges(spec["model"]["merges"], vocab, len(regular_tokens))
        self._build_automaton(regular_tokens)

    def _index_merges(
        self, merges: list, vocab: dict[str, int], num_tokens: int
    ) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self._merges = pd.Index(left * self._size + right)
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        if (
            len(merged) != num_tokens - 256
            or not self._stay_apart(left, right, self._rank[merged]).all()
        ):
            raise ValueError(
                "Every token must be a byte, or the outcome of exactly one merge."
            )

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        """Build the Aho-Corasick automaton.

        States are token prefixes. An edge's index in `_edges` is its target state.
        """
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: bytes, lookup: dict[bytes, int]) -> int:
            while text and text not in lookup:
                text = text[1:]
            return lookup.get(text, -1)

        self._edges = pd.Index(
            [-1, *(states[p[:-1]] * 256 + p[-1] for p in prefixes[1:])]
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self._longest = np.array(
            [find_longest_suffix(prefix, tokens) for prefix in prefixes]
        )
        self._shorter = np.full(self._size, -1)
        self._shorter[list(tokens.values())] = [
            find_longest_suffix(t[1:], tokens) for t in tokens
        ]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` crosses the boundary of each token pair.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        subtokens at the boundary must not have a higher-priority merge; ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._merges.get_indexer(left * self._size + right)
            would_merge = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pending[would_merge]] = False
            unresolved = ~would_merge & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Cache of recently checked pairs, each stored as `2 * key + is_compatible`."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        slots = keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        no_limit = np.full(len(misses), len(self._merges))
        entries[misses] = 2 * keys[misses] + self._stay_apart(
            left[misses], right[misses], no_limit
        )
        self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states * 256 + next_bytes)
        unmatched = np.flatnonzero(next_states < 0)
        if len(unmatched):
            next_states[unmatched] = self._advance(
                self._fallback[states[unmatched]], next_bytes[unmatched]
            )
        return next_states

    def _mark_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ):
        """Encode a batch of short pre-tokens with vectorized operations.

        Return an array with each token's id at the position of its last byte, and -1 elsewhere.
        """
        last_token, end_ids = np.full((2, len(data)), -1)
        active_starts = starts
        active_stops = stops
        states = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active_starts):
            pos = active_starts + depth
            states = self._advance(states, data[pos])
            tokens = self._longest[states]
            depth += 1
            while len(pos):
                last_token[pos] = tokens
                partial = np.flatnonzero(self._length[tokens] < depth)
                pos, tokens = pos[partial], tokens[partial]
                incompatible = np.flatnonzero(
                    ~self._compatible(last_token[pos - self._length[tokens]], tokens)
                )
                pos = pos[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            remaining = np.flatnonzero(active_starts + depth < active_stops)
            active_starts = active_starts[remaining]
            active_stops = active_stops[remaining]
            states = states[remaining]

        pos = stops - 1
        while len(pos):
            end_ids[pos] = last_token[pos]
            pos = pos - self._length[last_token[pos]]
            unfinished = np.flatnonzero(pos >= starts)
            pos, starts = pos[unfinished], starts[unfinished]
        return end_ids

    @cached_property
    def _edge_targets(self) -> dict[int, int]:
        return {edge: state for state, edge in enumerate(self._edges.tolist())}

    def _mark_alone(self, pretoken: bytes, end_ids: np.ndarray) -> None:
        """Encode one long pre-token in linear time.

        Write each token's id to `end_ids` at the position of its last byte.
        """
        edges, lengths = self._edge_targets, self._length

        def is_compatible(left: int, right: int) -> bool:
            key = left * self._size + right
            entry = self._verdicts[key % _PAIR_CACHE_SIZE]
            if entry >> 1 == key:
                return entry & 1 == 1
            return self._compatible(np.array([left]), np.array([right]))[0]

        last_token = np.empty(len(pretoken), np.int64)
        state = 0
        for pos, byte in enumerate(pretoken):
            while state * 256 + byte not in edges:
                state = self._fallback[state]
            state = edges[state * 256 + byte]
            token = self._longest[state]
            while lengths[token] <= pos and not is_compatible(
                last_token[pos - lengths[token]], token
            ):
                token = self._shorter[token]
            last_token[pos] = token
        pos = len(pretoken) - 1
        while pos >= 0:
            end_ids[pos] = last_token[pos]
            pos -= lengths[last_token[pos]]

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pretokens)
        starts, stops = offsets[:-1], offsets[1:]
        is_short = stops - starts <= _MAX_VECTORIZED_BYTES
        end_ids = self._mark_side_by_side(data, starts[is_short], stops[is_short])
        for start, stop in zip(starts[~is_short], stops[~is_short], strict=True):
            self._mark_alone(data[start:stop].tobytes(), end_ids[start:stop])
        for token, token_id in self._special.items():
            if (index := pretokens.index(token).as_py()) >= 0:
                end_ids[starts[index] : stops[index]] = -1
                end_ids[stops[index] - 1] = token_id
        is_end = end_ids >= 0
        return to_binary_array(
            end_ids[is_end].astype(ID_TYPE), lengths_to_offsets(is_end)[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, deduplicating pre-tokens within each chunk first."""
        encoded = []
        for chunk in iter_slices_by_size(texts):
            data, text_offsets = flatten_bytes(texts[chunk])
            pretoken_offsets = self._splitter.offsets(data, text_offsets)
            pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
            ids, offsets = flatten_bytes(
                self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
            )
            encoded.append(
                to_binary_array(
                    ids, offsets[pretoken_offsets.searchsorted(text_offsets)]
                )
            )
        return pa.concat_arrays(encoded).cast(pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        texts = []
        for chunk in iter_slices_by_size(encoded):
            data, offsets = flatten_bytes(encoded[chunk])
            ids = np.minimum(data.view(ID_TYPE), self._size)
            token_bytes, token_offsets = flatten_bytes(self._spellings.take(ids))
            raw_texts = to_binary_array(
                token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
            )
            texts += (text.decode(errors="replace") for text in raw_texts.to_pylist())
        return pa.array(texts, pa.string())


def encode(documents_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize `text` and add the `ids` and `n_tokens` columns, without a shuffle.

    No tokens are inserted, and there is no truncation or padding. Special tokens in the text map
    to their ids. Null and empty texts produce no ids, duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """

    @arrow_udf("binary")
    def byte_pair_ids(texts: pa.Array) -> pa.Array:
        return codec.encode(texts)

    # Otherwise Spark would inline the UDF into every reference to `ids` and re-encode the text.
    encode_udf = byte_pair_ids.asNondeterministic()
    encoded_df = documents_df.withColumn("ids", encode_udf(col("text").cast("string")))
    return encoded_df.withColumn(
        "n_tokens", expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}")
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids` into a `text` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def byte_pair_text(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_df.withColumn("text", byte_pair_text("ids"))

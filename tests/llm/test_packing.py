"""Test sequence packing for capacity limits, packing efficiency and document preservation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from chartlake.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from chartlake.llm.queries import packed_sequences
from chartlake.session import scratch_table
from tests.llm.support import (
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import collect_rows


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        lengths = [piece["length"] for piece in pieces]
        assert [piece["offset"] for piece in pieces] == [0, *accumulate(lengths[:-1])]
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return sequences


def expected_pieces(tokenizer, doc_id, text, max_length):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    start = 0
    for piece, stop in enumerate(reversed(range(len(ids), 0, -max_length))):
        yield doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())
        start = stop


def test_placement_matches_brute_force():
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=0.45, weights=(1.0, 0.37, 0.61)
    )
    rng, sequences, bins = random.Random(1), OpenSequences(capacity), []

    def get_remaining_capacity(lengths):
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        return [
            (limit - amount) / limit for amount, limit in zip(usage, capacity.limits)
        ]

    for length in (rng.randint(1, capacity.longest_piece) for _ in range(400)):
        candidates = [
            (sum((w * r) ** 2 for w, r in zip(capacity.weights, remaining)), bin_index)
            for bin_index, lengths in enumerate(bins)
            if min(remaining := get_remaining_capacity([*lengths, length])) >= 0
        ]
        _, best_bin = min(candidates, default=(0, len(bins)))
        bins += [[]] * (best_bin == len(bins))
        assert sequences.place(length) == (best_bin, sum(bins[best_bin]))
        bins[best_bin].append(length)
    with pytest.raises(ValueError, match="does not fit"):
        sequences.place(capacity.longest_piece + 1)


def test_packs_corpus_into_near_minimum_sequence_count(spark, tokenizer):
    result = packed_sequences(spark, data_folder())
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    rows = collect_rows(result)
    expected = [
        piece
        for row in read_table_rows("documents")
        for piece in expected_pieces(tokenizer, row["doc_id"], row["text"], 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    min_sequences = sum(row["length"] for row in rows) / 2048
    assert len(collect_sequences(rows, SequenceCapacity())) <= 1.01 * min_sequences


def test_packs_edge_case_rows_across_multiple_pools(spark, codec, tokenizer):
    capacity = SequenceCapacity(tokens=32, documents=3)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 5000)),
    ]
    documents = edge_cases + [(100 + n, " a" * n) for n in range(70)]
    packed_df = scratch_table(
        pack_documents(make_corpus_df(spark, documents), codec, capacity, 20)
    )
    rows = collect_rows(packed_df)

    expected = [
        piece for row in documents for piece in expected_pieces(tokenizer, *row, 32)
    ]
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(expected)
    expected_ids = {
        n: b"".join(p["ids"] for p in s)
        for n, s in collect_sequences(rows, capacity).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == expected_ids
    assert pack_documents(make_corpus_df(spark, []), codec).isEmpty()

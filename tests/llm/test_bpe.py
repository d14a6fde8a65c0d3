"""Test the BPE encoder and decoder against the `tokenizers` library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.bpe import BytePairCodec, decode, encode
from chartlake.llm.queries import token_round_trip
from tests.llm.support import (
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import collect_rows

FRAGMENTS = "' s re ll 've a aa 1 ² ! === é 字 😀 <|endoftext|> <|endof text|>".split()
SEPARATORS = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "\x00"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS + SEPARATORS), max_size=12).map(
    "".join
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def expected_ids(tokenizer, texts):
    return [
        packed(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=20))
def test_encode_matches_reference_and_round_trips(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_long_pretokens(codec, tokenizer):
    texts = [
        "a" * 100_001,
        "=" * 999,
        " " * 500 + "x",
        "字" * 300,
        random_text(1, 400).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(tokenizer, texts)


def test_decode_matches_reference_for_arbitrary_ids(codec, tokenizer):
    sequences = [[], [127], [50256, 0], [99_999, 64]]
    sequences += np.random.default_rng(1).choice(300, (50, 9)).tolist()
    decoded = codec.decode(pa.array(map(packed, sequences))).to_pylist()
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_handles_edge_case_rows(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 400_000)),
    ]
    result = decode(encode(make_corpus_df(spark, rows), codec), codec)
    assert "Exchange" not in get_executed_plan(result)
    actual = collect_rows(result)
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        (n, t or "") for n, t in rows
    ]
    assert [row["n_tokens"] for row in actual[:3]] == [0, 0, 2]
    assert decode(encode(make_corpus_df(spark, []), codec), codec).isEmpty()


def test_round_trip_encodes_each_text_once(spark):
    assert (
        get_executed_plan(token_round_trip(spark, data_folder())).count(
            "byte_pair_ids("
        )
        == 1
    )


def test_digests_match_reference_for_all_documents(spark, tokenizer):
    documents = read_table_rows("documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row, ids in zip(
            documents, expected_ids(tokenizer, [r["text"] for r in documents])
        )
    ]
    assert collect_rows(token_round_trip(spark, data_folder())) == expected

"""Test the five pipeline stages end to end on a small synthetic corpus."""

import pyarrow as pa

import corpus_pipeline
from chartlake.session import create_local_df, scratch_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_expected_rows_and_preserve_clean_documents(spark, codec):
    passage = random_text("passage", 60).capitalize() + "."
    intro = random_text("intro", 200)
    clean_texts = {
        1: random_text(1, 300),
        2: f"{random_text(2, 99)} {passage}",
        3: random_text(3, 30_000),
    }
    clean_texts[None] = random_text(4, 50)
    dirty_texts = {
        10: None,
        11: "",
        12: "1 2 3 " * 30,
        20: "too short",
        21: random_text(21, 80).upper(),
        30: clean_texts[1],
        31: f"{clean_texts[1]} with an ending",
        40: passage,
        41: f"{intro} {passage}",
    }
    texts = [*clean_texts.items(), (1, clean_texts[1]), *dirty_texts.items()]
    rows = [
        (doc_id, text, "aa" if doc_id != 2 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))

    remaining_ids = set(clean_texts | dirty_texts)
    dropped_by_stage = [{10, 11, 12}, {20, 21}, {30, 31}, {40}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        result = scratch_table(stage(spark, docs, "unused"))
        assert result.dtypes == docs.dtypes
        docs, remaining_ids = result, remaining_ids - dropped_ids
        assert {row["doc_id"] for row in collect_rows(docs)} == remaining_ids
    assert all(row["n_chars"] == len(row["text"]) for row in collect_rows(docs))

    tokens_by_doc = dict.fromkeys(remaining_ids, b"")
    for row in collect_rows(
        corpus_pipeline.best_fit_packing(spark, docs, "unused").orderBy("piece")
    ):
        tokens_by_doc[row["doc_id"]] += row["ids"]
    decoded = codec.decode(
        pa.array(value[:-4] for value in tokens_by_doc.values())
    ).to_pylist()
    assert dict(zip(tokens_by_doc, decoded)) == clean_texts | {41: intro}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Test the corpus jobs against naive reference SQL, on the shared documents plus edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.llm import equivalent_sql, queries
from tests.llm.support import random_text, read_table_rows
from tests.support import assert_same_rows, collect_rows


def edge_case_documents():
    """Return synthetic (doc_id, text) pairs that cover edge cases."""
    words = random_text("threshold", 104).split()
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0bWORDS",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        "😀 #|\r\n" * 30,
        f"{random_text('long', 20_000)}\n" * 2,
    ]
    # The slices share 85 and 84 of the full text's 100 shingles, on either side of the threshold.
    texts += [" ".join(part) for part in (words, words[:89], words[16:])]
    duplicate_text = random_text("twice", 40)
    other_text = random_text("other", 40)
    id_edge_cases = [
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, other_text),
        (-2, other_text),
        (None, duplicate_text),
        (None, "no id"),
    ]
    return [*enumerate(texts, -100), *id_edge_cases]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.quality_verdicts, equivalent_sql.QUALITY_CHECK_SQL, id="quality"
        ),
        pytest.param(
            queries.near_duplicates,
            equivalent_sql.NEAR_DUPLICATES_SQL,
            id="near copies",
        ),
    ],
)
def test_job_matches_equivalent_sql(spark, tmp_path, job, statement):
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_documents()
    ]
    documents = pa.Table.from_pylist(read_table_rows("documents") + edge_case_rows)
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect()
        .register("documents", documents)
        .sql(statement)
        .to_arrow_table()
    )
    assert_same_rows(collect_rows(job(spark, str(tmp_path))), expected.to_pylist())

"""Helpers for small synthetic corpora, and pure Python versions of shared definitions."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from chartlake.session import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row rank text_hash size bundle shard slot lane ids n_tokens length offset piece node group "
    "copy score kept n_words matches license units cut rest removed_chars part a.b"
).split()


def data_folder(name="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def read_table_rows(table, name="sf0.01"):
    return pq.read_table(Path(data_folder(name), f"{table}.parquet")).to_pylist()


def make_corpus_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs and add CONFLICTING_COLUMNS."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_text(seed, num_words):
    """Generate random words. Texts with different seeds share at most a few by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=6)) for _ in range(num_words)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))

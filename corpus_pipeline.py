"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is materialized as Parquet, so executor loss never triggers recomputation of an earlier stage. All
stages except the last preserve their input columns. See each stage's operator for how it handles
nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.bpe import BytePairCodec
from chartlake.llm.corpus import configure_for_text, read_table
from chartlake.llm.language import filter_by_language_score, train_language_model
from chartlake.llm.near_duplicates import drop_near_duplicates
from chartlake.llm.packing import pack_documents
from chartlake.llm.quality import filter_by_quality
from chartlake.llm.repeats import deduplicate_passages
from chartlake.session import scratch_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled languages and drop documents not mostly in one of them."""
    configure_for_text(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or not prose."""
    configure_for_text(spark)
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap in five-word shingles)."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update `n_chars`, and drop documents that become empty."""
    configure_for_text(spark)
    return deduplicate_passages(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the resulting chunks of token IDs into 2,048-token sequences."""
    configure_for_text(spark)
    return pack_documents(docs, BytePairCodec())


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs

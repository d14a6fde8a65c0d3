"""Predefined corpus jobs. Each takes a Spark session and a folder of `<table>.parquet` files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from chartlake.llm import bpe, chat, language, neighbours, quality
from chartlake.llm.corpus import read_table
from chartlake.llm.expressions import or_empty
from chartlake.llm.licenses import scan_licenses
from chartlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from chartlake.llm.packing import pack_documents
from chartlake.llm.repeats import remove_repeats
from chartlake.llm.sharding import assign_shards, stored_size
from chartlake.session import scratch_table


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def balanced_shards(
    spark: SparkSession, folder: str, num_shards: int = 40
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with identical texts in the same shard."""
    manifest = _read_documents(spark, folder).select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        xxhash64(or_empty("text")).alias("text_hash"),
    )
    assigned = assign_shards(
        scratch_table(manifest), num_shards, col("size"), col("text_hash")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each text and report the removed spans."""
    return remove_repeats(_read_documents(spark, folder))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each text's token count, with SHA-256 digests of its token IDs and decoded text."""
    codec = bpe.BytePairCodec(tokenizer)
    encoded = bpe.encode(_read_documents(spark, folder), codec).drop("text")
    return bpe.decode(encoded, codec).select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])["text"]
    formatted = chat.merge_conversation_parts(
        chat.format_conversations(turns, template)
    ).withColumns(
        {
            "formatted": array_join(col("segments")["text"], ""),
            "loss_text": template.unescaped(array_join(loss_segments, "")),
        }
    )
    serialized_turns = expr(
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return formatted.withColumn("turns", template.parsed(col("formatted"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(serialized_turns).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        _sha256("loss_text").alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Search all embeddings for the `k` nearest to each one whose ID is divisible by `query_stride`."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    return neighbours.search(neighbours.build_index(vectors, k), queries)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's basic metrics, whether it fails a base rule, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = {name: col(name) for name in metric_names}
    base_failed = reduce(or_, (rule.verdict(metrics) for rule in quality.BASE_RULES))
    evaluated = quality.evaluate_quality(
        _read_documents(spark, folder), report=metric_names
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's best-matching license, if any, and all its matching passages."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id", "license", "dice", "matches"
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token training sequences."""
    return pack_documents(
        _read_documents(spark, folder), bpe.BytePairCodec(tokenizer), with_ids=False
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language, holding a quarter of the documents out of training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", coalesce(is_held_out, lit(False)).alias("held_out")
    )
    model = language.train_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(percent)
    )

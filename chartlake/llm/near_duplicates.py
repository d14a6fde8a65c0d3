"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Hash each text to a signature of 16-bit symbols. Identical shingle sets share one node.
2. Split each signature into m chunks. By the pigeonhole principle, two signatures that differ in
   fewer than 2m symbols have a chunk with at most one mismatch, so each node is indexed by every
   leave-one-out variant of each chunk (based on Norouzi, Punjani and Fleet, 2012).
3. Connect nodes that share a key and are within that Hamming distance into candidate groups.
4. Verify links on the full shingle sets within each group, so each text is shuffled only once.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from chartlake.llm.arrays import (
    flatten_bytes,
    hash_sequences,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_slices_by_size,
)
from chartlake.llm.components import label_components
from chartlake.llm.expressions import NULL_ID_RANK, document_rank
from chartlake.llm.linking import spanning_links
from chartlake.llm.words import hash_windows, split_words
from chartlake.session import scratch_table

_SYMBOL = np.dtype("<u2")
_CHUNK_SYMBOLS = 5
_MAX_CHUNKS = 128
_SHINGLE_BATCH_SIZE = 2048
# Composite key that identifies a row even when ids are duplicated or null.
_ROW_KEY = ["rank", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingles have at least `percent` Jaccard similarity.

    The signature has the minimum length for which a pair at the threshold falls outside the Hamming
    radius with probability at most `miss_rate`. The probability is far lower for more similar
    pairs. Each task compares blocks of about `block_rows` texts or `block_bytes` bytes.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_rows: int = 256
    block_bytes: int = 4 << 20

    @cached_property
    def chunks(self) -> int:
        threshold = self.percent / 100
        for num_chunks in range(1, _MAX_CHUNKS + 1):
            num_symbols = num_chunks * _CHUNK_SYMBOLS
            miss_probability = sum(
                math.comb(num_symbols, errors)
                * (1 - threshold) ** errors
                * threshold ** (num_symbols - errors)
                for errors in range(2 * num_chunks, num_symbols + 1)
            )
            if miss_probability <= self.miss_rate:
                return num_chunks
        raise ValueError(
            f"{self.percent}% is too low for a miss rate of {self.miss_rate}."
        )

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as sorted 64-bit hashes."""
        for part in iter_slices_by_size(texts):
            words = split_words(texts[part])
            windows = hash_windows(words.hashes, self.shingle_words)
            for start, stop in pairwise(words.bounds.tolist()):
                if stop - start >= self.shingle_words:
                    shingles = np.sort(windows[start : stop - self.shingle_words + 1])
                    yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
                elif stop > start:
                    yield hash_sequences(
                        words.hashes[start:stop], np.array([stop - start])
                    )
                else:
                    yield windows[:0]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, 128-bit fingerprint and MinHash signature of each shingle set.

        The fingerprint and signature are null for an empty set.
        """
        seeds = np.arange(1, self.chunks * _CHUNK_SYMBOLS + 1, dtype=np.uint64)
        multipliers = (mix64(seeds).astype(np.uint32) | 1)[:, None]
        sizes = []
        fingerprints = [None] * len(texts)
        signatures = [None] * len(texts)
        for row, shingles in enumerate(self.shingle_sets(texts)):
            sizes.append(len(shingles))
            if len(shingles):
                values = shingles.astype(np.uint32)
                starts = range(0, len(values), _SHINGLE_BATCH_SIZE)
                min_hashes = [
                    (multipliers * values[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
                    for i in starts
                ]
                signatures[row] = (
                    np.minimum.reduce(min_hashes).astype(_SYMBOL).tobytes()
                )
                fingerprints[row] = hashlib.blake2b(shingles, digest_size=16).digest()
        binary_arrays = (
            pa.array(values, pa.binary()) for values in (fingerprints, signatures)
        )
        fields = [pa.array(sizes, pa.int64()), *binary_arrays]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "signature"]
        )

    def within_radius(
        self, block: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = (
            flatten_bytes(block["signature"])[0].view(_SYMBOL).reshape(len(block), -1)
        )
        return (
            lambda row, candidates: (symbols[candidates] != symbols[row]).sum(axis=1)
            <= self.radius
        )

    def confirmed(
        self, block: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        within_radius = self.within_radius(block)
        shingle_sets = list(self.shingle_sets(block["text"]))
        sizes = np.array(list(map(len, shingle_sets)))
        offsets = lengths_to_offsets(sizes)
        codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        last_seen_row = np.full(len(unique_shingles), -1)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = within_radius(row, candidates)
            neighbours = candidates[is_match]
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[neighbours], sizes[neighbours])]
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[neighbours])[:-1], dtype=np.int64
            )
            is_match[is_match] = 100 * overlap >= self.percent * (
                sizes[row] + sizes[neighbours] - overlap
            )
            return is_match

        return matches


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace with A to Z lowercased, and long texts are not truncated. A text
    shorter than a shingle counts as one shingle. Null texts and texts without words match nothing.
    Null ids are ignored when labelling components, so rows whose component has no id get a null
    `component_id` and are kept. Duplicate rows get the same result. Empty input gives empty output.
    """
    component_id = expr(f"if(leader.rank < {NULL_ID_RANK}, leader.rank, doc_id)")
    return _with_component_leaders(documents, config).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `find_near_duplicate_groups` group, even with duplicate rows or ids."""
    duplicates = _with_component_leaders(documents, config).where(
        "leader <> struct(rank, text_hash)"
    )
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy(*_ROW_KEY))
    return (
        documents.select(struct("*").alias("row"), *_row_key())
        .join(duplicates.select(*_ROW_KEY), _ROW_KEY, "anti")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .select("row.*")
    )


def _row_key() -> list[Column]:
    return [document_rank("doc_id").alias("rank"), xxhash64("text").alias("text_hash")]


def _with_component_leaders(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's sketch, with the smallest row key in its component as `leader`."""

    @arrow_udf("n_shingles long, fingerprint binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        return config.sketch(texts)

    texts = documents.select("doc_id", *_row_key(), "text")
    sketches = scratch_table(
        texts.withColumn("sketch", sketch("text")).select(
            "doc_id", *_ROW_KEY, "sketch.*"
        )
    )
    nodes = scratch_table(
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min(struct(*_ROW_KEY, "signature")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "fingerprint", "first.*")
    )

    candidate_groups = label_components(hamming_links(nodes, config)).toDF(
        "node", "group"
    )
    candidates = scratch_table(
        candidate_groups.join(nodes, "node")
        .join(texts, _ROW_KEY)
        .select("group", "node", "signature", "text")
        .dropDuplicates(["node"])
    )
    load = greatest(
        octet_length("text") / config.block_bytes, lit(1 / config.block_rows)
    )
    components = label_components(spanning_links(candidates, config.confirmed, load))

    labelled_nodes = scratch_table(
        nodes.join(components, "node", "left").select(
            "fingerprint", *_ROW_KEY, coalesce("component", "node").alias("component")
        )
    )
    leaders = labelled_nodes.groupBy("component").agg(
        F.min(struct(*_ROW_KEY)).alias("leader")
    )
    leader_lookup = labelled_nodes.join(scratch_table(leaders), "component").select(
        "fingerprint", "leader"
    )
    return sketches.join(leader_lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", struct(*_ROW_KEY))
    )


def hamming_links(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges connecting all materialized (`node`, `signature`) rows within the radius."""
    symbol_bytes = _SYMBOL.itemsize
    chunk_bytes = _CHUNK_SYMBOLS * _SYMBOL.itemsize
    symbol_offsets = lit(list(range(0, config.chunks * chunk_bytes, symbol_bytes)))
    bucket_key_expr = f"""xxhash64(
        place,
        substring(signature, place - place % {chunk_bytes} + 1, place % {chunk_bytes}),
        substring(signature, place + {symbol_bytes + 1}, {chunk_bytes - symbol_bytes} - place % {chunk_bytes})
    )"""
    postings = nodes.withColumn("place", explode(symbol_offsets)).selectExpr(
        f"{bucket_key_expr} AS group", "node"
    )
    # Near-duplicates share most of their keys, so keep only one key per distinct member set.
    shared_keys = (
        postings.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    buckets = postings.join(scratch_table(shared_keys), "group")
    members = scratch_table(buckets.join(nodes.select("node", "signature"), "node"))
    return spanning_links(members, config.within_radius, lit(1 / config.block_rows))

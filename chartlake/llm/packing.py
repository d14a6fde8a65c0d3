"""Pack tokenised documents into training sequences using best-fit vector bin packing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartlake.llm.arrays import iter_sorted_groups
from chartlake.llm.bpe import ID_TYPE, BytePairCodec, encode


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight given to unused capacity in each dimension.

    A chunk attends only to itself, so its attention cost is its length squared. `attention` caps
    the total cost, as a fraction of the cost of a single chunk of length `tokens`.
    """

    tokens: int = 2048
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    @property
    def limits(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(self.limits[2] ** 0.5))


class OpenSequences:
    """Tracks the residual capacity of a pool's open sequences, one matrix column per sequence."""

    def __init__(self, capacity: SequenceCapacity):
        self._limits = np.array(capacity.limits)
        self._scale = (np.array(capacity.weights) / self._limits) ** 2
        self._residuals = np.empty((3, 0), np.int64)
        self._numbers: list[int] = []
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk to minimize the weighted residual norm and return (sequence, offset)."""
        demand = np.array([length, 1, length * length])
        if (demand > self._limits).any():
            raise ValueError(
                f"A piece of {length} tokens does not fit into an empty sequence."
            )
        feasible = np.flatnonzero((self._residuals >= demand[:, None]).all(axis=0))
        if len(feasible):
            remaining_capacity = (
                self._residuals.take(feasible, axis=1) - demand[:, None]
            )
            best_idx = feasible[
                np.argmin(self._scale @ np.square(remaining_capacity, dtype=float))
            ]
        else:
            best_idx = len(self._numbers)
            self._residuals = np.column_stack([self._residuals, self._limits])
            self._numbers.append(self._started)
            self._started += 1
        placement = (
            self._numbers[best_idx],
            self._limits[0] - self._residuals[0, best_idx],
        )
        self._residuals[:, best_idx] -= demand
        if not self._residuals[:, best_idx].all():
            self._residuals = np.delete(self._residuals, best_idx, axis=1)
            del self._numbers[best_idx]
        return placement


def chunk_documents(
    documents: DataFrame, codec: BytePairCodec, chunk_size: int, separator_id: int = 0
) -> DataFrame:
    """Return one row per document chunk: `doc_id`, `piece`, `start`, `length` and `ids`.

    `separator_id` is appended to each document's token ids, so a null or empty text yields one
    token. Only documents longer than `chunk_size` tokens are split: the first chunk holds the
    remainder, and the rest are full.
    """
    id_bytes = ID_TYPE.itemsize
    separator = lit(separator_id.to_bytes(id_bytes, "little"))
    end_offsets = expr(
        f"sequence(n_tokens % {chunk_size} + 1, n_tokens + 1, {chunk_size})"
    )
    return (
        encode(documents.select("doc_id", "text"), codec)
        .select(
            "doc_id", concat("ids", separator).alias("ids"), end_offsets.alias("stops")
        )
        # A plain explode would add a filter on `stops` and re-encode every text to evaluate it.
        .select("doc_id", "ids", posexplode_outer("stops").alias("piece", "stop"))
        .withColumn("start", expr(f"greatest(stop - {chunk_size}, 0)"))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "stop - start AS length",
            f"substring(ids, {id_bytes} * start + 1, {id_bytes} * (stop - start)) AS ids",
        )
    )


def pack_pieces(
    chunks: DataFrame, num_pools: int, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, `piece`, `length` and `ids_crc32`.

    Chunks are hash-partitioned into `num_pools` pools to spread out duplicate texts. Each pool
    streams through one task, longest chunk first, and only its open sequences are held in memory.
    """
    key_columns = ["doc_id", "piece", "ids_crc32"]
    # Each pool's sequence ids start at its pool id and increase in steps of `num_pools`.
    pooled_chunks = chunks.drop("offset").withColumn(
        "sequence_id", pmod(xxhash64(*key_columns), num_pools)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pool_id,), parts in iter_sorted_groups(batches, ["sequence_id"]):
            sequences = OpenSequences(capacity)
            for part in parts:
                local_ids, offsets = np.array(
                    list(map(sequences.place, part["length"].tolist()))
                ).T
                column_idx = part.schema.get_field_index("sequence_id")
                part = part.set_column(
                    column_idx, "sequence_id", pa.array(local_ids * num_pools + pool_id)
                )
                yield part.append_column("offset", pa.array(offsets))

    return (
        pooled_chunks.repartition("sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), *key_columns)
        .mapInArrow(
            pack_partition, StructType(list(pooled_chunks.schema)).add("offset", "long")
        )
    )


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: SequenceCapacity = SequenceCapacity(),
    documents_per_pool: int = 8192,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise, chunk and pack a corpus, with one pass over the texts and one shuffle.

    Returns one row per chunk: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`,
    `offset` and, if `with_ids` is set, `ids`. A sequence consists of its chunks ordered by
    `offset`. Each pool holds about `documents_per_pool` documents and adds at most one sequence of
    waste on top of best-fit packing.

    Null and empty texts yield a one-token chunk. Duplicate rows and null ids are packed normally,
    and chunks of equal length are placed in id order. Empty input gives empty output.
    """
    num_pools = max(1, -(-documents.count() // documents_per_pool))
    chunks = chunk_documents(documents, codec, capacity.longest_piece)
    layout_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_columns = ["ids"] * with_ids
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).select(
        *layout_columns, *token_columns
    )
    return pack_pieces(chunks, num_pools, capacity).select(
        *layout_columns, "sequence_id", "offset", *token_columns
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )

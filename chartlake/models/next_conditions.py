"""Predict each patient's next conditions from code co-occurrence across patients.

A candidate's score is the sum of P(candidate | code) over the patient's known codes. This
conditional probability is stored as `share`. The ranking is exact. Ties are broken by code
frequency, and the most frequent codes also fill the list when too few candidates score above zero.
"""

from collections.abc import Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, nth_value

from chartlake.operators.comorbidity import (
    collect_code_sets,
    held_codes,
    count_patients_per_code,
    count_patients_per_pair,
)
from chartlake.operators.joins import broadcast_if_small, get_broadcast_limit
from chartlake.operators.running import with_rank
from chartlake.session import checkpoint, checkpoint_with_metric

# Store shares as fixed-point integers so that scores do not depend on summation order.
_SHARE_SCALE = 10**9
_MAX_CELLS_PER_BATCH = 2**22
_NUM_TOP_CANDIDATES = 32


def suggest_conditions(
    conditions: DataFrame, known_before: date, count: int = 5
) -> DataFrame:
    """Return the top `count` new codes per patient, based on onsets before `known_before`."""
    history = conditions.filter(
        col("code").isNotNull() & (col("onset_date") < known_before)
    )
    sets = checkpoint(collect_code_sets(history))
    totals, vocabulary_size = checkpoint_with_metric(
        count_patients_per_code(sets), F.count("*")
    )
    symmetric_pairs_sql = (
        "stack(2, code_a, code_b, code_b, code_a) AS (code, candidate)"
    )
    # Skip codes seen in only one patient: they can only suggest codes that patient already has.
    shares = (
        count_patients_per_pair(sets, min_patients=1)
        .selectExpr(symmetric_pairs_sql, "pair_patients")
        .join(totals.filter("patients > 1"), "code")
        .selectExpr(
            "code",
            "candidate",
            f"bigint({_SHARE_SCALE} * (pair_patients / patients)) AS share",
        )
    )
    can_broadcast = (
        0 < 8 * vocabulary_size**2 <= get_broadcast_limit(conditions.sparkSession)
    )
    return (_rank_with_matrix if can_broadcast else _rank_with_joins)(
        sets, totals, shares, count
    )


def _rank_with_matrix(
    sets: DataFrame, totals: DataFrame, shares: DataFrame, count: int
) -> DataFrame:
    """Rank candidates in NumPy using a broadcast code-by-code matrix, avoiding a shuffle."""
    by_frequency = totals.toArrow().sort_by(
        [("patients", "descending"), ("code", "ascending")]
    )
    vocabulary = by_frequency["code"].combine_chunks()
    entries = shares.toArrow()
    rows, columns = (
        pc.index_in(entries[c], vocabulary).to_numpy() for c in ("code", "candidate")
    )
    share_matrix = np.zeros((len(vocabulary), len(vocabulary)), np.int64)
    share_matrix[rows, columns] = entries["share"].to_numpy()
    broadcast_model = sets.sparkSession.sparkContext.broadcast(
        (vocabulary, share_matrix)
    )

    def rank_batch(patients: pa.RecordBatch) -> pa.RecordBatch:
        codes, matrix = broadcast_model.value
        lengths = pc.list_value_length(patients["codes"]).to_numpy()
        known_code_idx = pc.index_in(patients["codes"].flatten(), codes).to_numpy()
        row_idx = np.arange(len(patients))
        scores = np.add.reduceat(matrix[known_code_idx], np.cumsum(lengths) - lengths)
        scores[np.repeat(row_idx, lengths), known_code_idx] = -1
        top_code_idx = np.empty((len(patients), count), np.int64)
        for rank in range(count):
            top_code_idx[:, rank] = scores.argmax(axis=1)
            scores[row_idx, top_code_idx[:, rank]] = -1
        patient_idx, rank = np.nonzero(
            np.arange(count) < (len(codes) - lengths)[:, None]
        )
        return pa.record_batch(
            {
                "patient_id": patients["patient_id"].take(patient_idx),
                "suggestion_rank": (rank + 1).astype(np.int32),
                "code": codes.take(top_code_idx[patient_idx, rank]),
            }
        )

    max_matrix_rows = _MAX_CELLS_PER_BATCH // len(vocabulary)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_set_size = (
                pc.list_value_length(batch["codes"]).to_numpy().max(initial=1)
            )
            chunk_size = max(1, max_matrix_rows // max_set_size)
            for start in range(0, len(batch), chunk_size):
                yield rank_batch(batch.slice(start, chunk_size))

    return sets.mapInArrow(
        rank_batches, "patient_id string, suggestion_rank int, code string"
    )


def _rank_with_joins(
    sets: DataFrame, totals: DataFrame, shares: DataFrame, count: int
) -> DataFrame:
    """Compute the same ranking with joins when the matrix is too large to broadcast.

    A frequent code co-occurs with nearly every candidate, so patients are first scored using only
    each code's top shares. This gives an upper bound on what the remaining shares could add
    (Fagin, Lotem and Naor, 2003) and usually leaves only a few candidates to score in full.
    Patients with no candidates pruned are scored on all shares.
    """
    code_rarity = totals.selectExpr("code AS candidate", "-patients AS rarity")
    code_ranks = broadcast_if_small(
        with_rank(code_rarity, [], ["rarity", "candidate"], "place")
    )
    known_codes = held_codes(sets)
    # The size(codes) + count most frequent codes always include `count` that the patient lacks.
    fallbacks = sets.selectExpr(
        "patient_id",
        f"explode(sequence(1, size(codes) + {count})) AS place",
        "0L AS share",
    ).join(code_ranks, "place")

    def score_candidates(*share_dfs: DataFrame) -> DataFrame:
        dfs = (
            df.select("patient_id", "candidate", "share")
            for df in (fallbacks, *share_dfs)
        )
        grouped = reduce(DataFrame.union, dfs).groupBy("patient_id", "candidate")
        return grouped.agg(F.sum("share").alias("score")).join(
            known_codes.toDF("patient_id", "candidate"),
            ["patient_id", "candidate"],
            "anti",
        )

    shares = broadcast_if_small(shares)
    sortable_shares = shares.withColumn("weakness", -col("share"))
    top_shares = broadcast_if_small(
        with_rank(sortable_shares, ["code"], ["weakness"], "n", _NUM_TOP_CANDIDATES)
    )
    residual_bounds = (
        known_codes.join(top_shares.filter(col("n") == _NUM_TOP_CANDIDATES), "code")
        .groupBy("patient_id")
        .agg(F.sum("share").alias("slack"))
    )
    score_window = Window.partitionBy("patient_id").orderBy(desc("score"))
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = checkpoint(
        score_candidates(known_codes.join(top_shares, "code"))
        .withColumn("bar", nth_value("score", count).over(full_window))
        .join(residual_bounds, "patient_id", "left")
        .fillna(0, ["bar", "slack"])
        .filter("score + slack >= bar")
    )
    shortlisted = candidates.filter("slack < bar")
    unpruned = candidates.filter("slack >= bar")
    full_scores = score_candidates(
        known_codes.join(shortlisted, "patient_id").join(shares, ["code", "candidate"]),
        known_codes.join(unpruned, "patient_id", "semi").join(shares, "code"),
    )
    scored = full_scores.join(code_ranks, "candidate").withColumn(
        "weakness", -col("score")
    )
    ranked = with_rank(scored, ["patient_id"], ["weakness", "place"], "n", count)
    return ranked.selectExpr(
        "patient_id", "int(n) AS suggestion_rank", "candidate AS code"
    )

"""Co-occurrence of conditions within patients.

All computations start from per-patient code sets. Each set is deduplicated, so its size is bounded
by the vocabulary regardless of how many rows the patient has.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    size,
    sort_array,
)

from chartlake.operators.cooccurrence import TILE_SIZE, generate_tiled_pairs
from chartlake.operators.graphs import transitive_closure
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.selections import active_codes
from chartlake.session import checkpoint_with_metric

MIN_SHARED_PATIENTS = 3


def collect_code_sets(df: DataFrame) -> DataFrame:
    """Aggregate (`patient_id`, `code`) rows into a sorted array of distinct `codes` per patient."""
    return df.groupBy("patient_id").agg(sort_array(collect_set("code")).alias("codes"))


def held_codes(code_sets: DataFrame) -> DataFrame:
    """Explode code sets into (`patient_id`, `code`) rows. The inverse of `collect_code_sets`."""
    return code_sets.select("patient_id", explode("codes").alias("code"))


def count_patients_per_code(code_sets: DataFrame) -> DataFrame:
    """Count the `patients` who have each `code`."""
    return held_codes(code_sets).groupBy("code").agg(count("*").alias("patients"))


def count_patients_per_pair(
    code_sets: DataFrame, min_patients: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Count `pair_patients` for each pair `code_a` < `code_b` shared by at least `min_patients`."""
    if min_patients > 1:
        code_sets = _prune_rare_codes_in_large_sets(code_sets, min_patients)
    return (
        generate_tiled_pairs(code_sets, "codes")
        .groupBy(col("a").alias("code_a"), col("b").alias("code_b"))
        .agg(F.sum("copies").alias("pair_patients"))
        .filter(col("pair_patients") >= min_patients)
    )


def _prune_rare_codes_in_large_sets(
    code_sets: DataFrame, min_patients: int
) -> DataFrame:
    """Drop codes with fewer than `min_patients` patients from sets larger than `TILE_SIZE`.

    These codes cannot appear in a frequent pair, and a large set may contain many of them.
    """
    is_large = size("codes") > TILE_SIZE
    frequent_codes = count_patients_per_code(code_sets).filter(
        col("patients") >= min_patients
    )
    pruned = collect_code_sets(
        held_codes(code_sets.filter(is_large)).join(frequent_codes, "code", "semi")
    )
    return code_sets.filter(~is_large).union(pruned)


def comorbidity_pairs(
    conditions: DataFrame, min_patients: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Return co-occurring pairs of active codes with their `lift` relative to independence."""
    code_sets, num_patients = checkpoint_with_metric(
        collect_code_sets(active_codes(conditions)), count("*")
    )
    totals = count_patients_per_code(code_sets)
    return (
        count_patients_per_pair(code_sets, min_patients)
        .join(totals.toDF("code_a", "patients_a"), "code_a")
        .join(totals.toDF("code_b", "patients_b"), "code_b")
        .selectExpr(
            "code_a",
            "code_b",
            "pair_patients",
            "patients_a",
            "patients_b",
            f"{num_patients}D * pair_patients / (double(patients_a) * patients_b) AS lift",
        )
    )


def frequent_sets(
    conditions: DataFrame,
    min_patients: int = MIN_SHARED_PATIENTS,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Mine frequent itemsets of two or more active codes using FP-growth."""
    code_sets, num_patients = checkpoint_with_metric(
        collect_code_sets(active_codes(conditions)), count("*")
    )
    min_count = max(min_patients, math.ceil(num_patients * min_support))
    # FP-growth uses ceil(minSupport * num_patients), so subtract 0.5 to allow for float error.
    fp_growth = FPGrowth(
        itemsCol="codes",
        minSupport=min((min_count - 0.5) / max(num_patients, 1), 1.0),
        numPartitions=int(
            conditions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    return (
        fp_growth.fit(code_sets)
        .freqItemsets.filter(f"size(items) > 1 AND freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS codes",
            "size(items) AS set_size",
            "freq AS patient_count",
            f"100D * freq / {num_patients} AS support_pct",
        )
    )


def prevalence_by_ancestor(conditions: DataFrame, code_parents: DataFrame) -> DataFrame:
    """Count the patients with an active code at or below each concept in the hierarchy."""
    ancestors = broadcast_if_small(
        transitive_closure(code_parents.select("code", "parent_code"))
        .toDF("code", "ancestor")
        .groupBy("code")
        .agg(collect_list("ancestor").alias("ancestors"))
    )
    concepts = expr("explode(array_union(array(code), coalesce(ancestors, array())))")

    def explode_concepts(df: DataFrame) -> DataFrame:
        return df.join(ancestors, "code", "left").withColumn("concept_code", concepts)

    # Each patient's codes are in one partition, so deduplicating their concepts needs no shuffle.
    patient_codes = held_codes(collect_code_sets(active_codes(conditions)))
    patient_counts = (
        explode_concepts(patient_codes)
        .groupBy("concept_code")
        .agg(count_distinct("patient_id").alias("patient_count"))
    )
    code_counts = (
        explode_concepts(patient_codes.groupBy("code").count())
        .groupBy("concept_code")
        .agg(
            expr("sum(if(code = concept_code, count, 0)) AS direct_patients"),
            expr("count(*) AS code_count"),
        )
    )
    return patient_counts.join(code_counts, "concept_code")

"""Evaluation of lab results against population baselines and clinical reference ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    sort_array,
    struct,
)

from chartlake.functions.clinical import (
    LABORATORY,
    MIN_BASELINE_ROWS,
    OUTLIER_Z,
    age_at,
    outlier_flag,
)
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.measurements import MEASUREMENT_KEYS, sample_stddev
from chartlake.operators.selections import numeric_observations
from chartlake.operators.versions import latest_observations, latest_rows

_Z_SCORE = "try_divide(value_quantity - mean_val, std_val) AS z_score"


def compute_baselines(
    observations: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Compute the mean and sample standard deviation per lab code, name and unit.

    Groups with fewer than `min_rows` results are excluded.
    """
    return (
        numeric_observations(observations, LABORATORY)
        .groupBy(*MEASUREMENT_KEYS)
        .agg(
            count("*").alias("total_obs"),
            avg("value_quantity").alias("mean_val"),
            sample_stddev("value_quantity").alias("std_val"),
        )
        .filter(col("total_obs") >= min_rows)
    )


def with_baselines(
    observations: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Join each lab result to every baseline for its code and add a `z_score`.

    A code with several names or units has several baselines, so a result can appear more than
    once. The score is null when the baseline has zero variance.
    """
    baselines_df = compute_baselines(observations, min_rows).withColumnsRenamed(
        {"code_display": "baseline_name", "value_unit": "baseline_unit"}
    )
    labs_df = numeric_observations(observations, LABORATORY)
    return labs_df.join(broadcast_if_small(baselines_df), "code").selectExpr(
        "*", _Z_SCORE
    )


def compute_z_scores(
    observations: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = OUTLIER_Z,
) -> DataFrame:
    """Compute the z-score and outlier flag of each lab result against every baseline for its code.

    `own_baseline` is true when the baseline also matches the result's name and unit.
    """
    return with_baselines(observations, min_rows).select(
        "observation_id",
        "patient_id",
        "code",
        col("value_quantity").alias("value"),
        col("value_unit").alias("unit"),
        "baseline_name",
        "baseline_unit",
        expr(
            "code_display <=> baseline_name AND value_unit <=> baseline_unit AS own_baseline"
        ),
        "z_score",
        outlier_flag("z_score", threshold).alias("flag"),
    )


def top_outliers(
    scored_df: DataFrame, threshold: float = OUTLIER_Z, limit: int = 100
) -> DataFrame:
    """Return the `with_baselines` rows with the largest absolute z-scores above `threshold`."""
    abs_z_score = F.abs("z_score")
    key_columns = (
        "observation_id",
        "baseline_name",
        "baseline_unit",
        "patient_id",
        "code",
    )
    detail_columns = ("code_display", "value_quantity", "value_unit", "effective_date")
    outliers_df = scored_df.filter(abs_z_score > threshold)
    return outliers_df.orderBy(abs_z_score.desc(), *key_columns, *detail_columns).limit(
        limit
    )


def abnormal_results(
    observations: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = OUTLIER_Z,
    limit: int = 100,
) -> DataFrame:
    """Return the top lab outliers, with the population mean and z-score rounded to two decimals."""
    return top_outliers(
        with_baselines(observations, min_rows), threshold, limit
    ).select(
        "patient_id",
        "code",
        col("code_display").alias("lab_test"),
        col("value_quantity").alias("value"),
        col("value_unit").alias("unit"),
        "effective_date",
        F.round("mean_val", 2).alias("population_mean"),
        F.round("z_score", 2).alias("z_score"),
        outlier_flag("z_score", threshold).alias("flag"),
    )


def detect_lab_alerts(
    records_df: DataFrame, baselines_df: DataFrame, threshold: float = OUTLIER_Z
) -> DataFrame:
    """Return the lab records, batch or streaming, that are outliers for their own baseline."""
    labs_df = records_df.filter(f"category = '{LABORATORY}' AND code IS NOT NULL")
    return (
        null_safe_join(labs_df, baselines_df, MEASUREMENT_KEYS)
        .selectExpr(
            "record_id",
            "observation_id",
            "patient_id",
            "code",
            "value_quantity AS value",
            _Z_SCORE,
        )
        .filter(F.abs("z_score") > threshold)
        .withColumn("flag", outlier_flag("z_score", threshold))
    )


def with_patient_columns(
    facts_df: DataFrame, patients: DataFrame, *columns: str
) -> DataFrame:
    """Left-join `columns` from each patient's latest record. Unmatched facts get nulls."""
    latest_patients_df = latest_rows(patients).select("patient_id", *columns)
    return facts_df.join(broadcast_if_small(latest_patients_df), "patient_id", "left")


def flag_by_reference_range(
    observations: DataFrame, patients: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Flag each current lab result against the first reference range that matches its patient.

    The ranges for each test are collected into one sorted array, which avoids join fan-out and an
    extra shuffle to select the match.
    """
    range_struct = struct(
        "range_id", "gender", "age_from", "age_to", "low_value", "high_value"
    )
    ranges_by_test_df = ranges_df.groupBy("code", "value_unit").agg(
        sort_array(collect_list(range_struct)).alias("ranges")
    )
    first_match_expr = """get(filter(ranges, r ->
        (r.gender IS NULL OR r.gender = gender)
        AND (r.age_from IS NULL OR r.age_from <= age)
        AND (r.age_to IS NULL OR r.age_to >= age)), 0)"""
    flag_expr = """CASE
        WHEN fit IS NULL THEN 'NO_RANGE'
        WHEN value_quantity < fit.low_value THEN 'LOW'
        WHEN value_quantity > fit.high_value THEN 'HIGH'
        ELSE 'NORMAL' END"""
    labs_df = numeric_observations(latest_observations(observations, LABORATORY))
    return (
        with_patient_columns(labs_df, patients, "birth_date", "gender")
        .withColumn("age", age_at(col("effective_date")))
        .join(broadcast_if_small(ranges_by_test_df), ["code", "value_unit"], "left")
        .withColumn("fit", expr(first_match_expr))
        .selectExpr(
            "observation_id",
            "patient_id",
            "code",
            "value_quantity AS value",
            "age",
            "fit.range_id",
            "fit.low_value",
            "fit.high_value",
            f"{flag_expr} AS flag",
        )
    )


def approx_reference_intervals(
    observations: DataFrame,
    patients: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the median and central 95% interval of each lab test by gender.

    Intended for tests that have no clinical reference range.
    """
    labs_df = numeric_observations(observations, LABORATORY).filter("code IS NOT NULL")
    keys = ("code", "value_unit", "gender")
    return (
        with_patient_columns(labs_df, patients, "gender")
        .groupBy(*keys)
        .agg(
            count("*").alias("result_count"),
            percentile_approx("value_quantity", [0.025, 0.5, 0.975], accuracy).alias(
                "cuts"
            ),
        )
        .filter(col("result_count") >= min_rows)
        .selectExpr(
            *keys,
            "result_count",
            "cuts[0] AS low_value",
            "cuts[1] AS median_value",
            "cuts[2] AS high_value",
        )
    )

"""Summary statistics per measurement type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from chartlake.functions.clinical import VITAL_SIGNS
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.running import RunningAggregate, with_running_aggregates
from chartlake.operators.selections import numeric_observations

MEASUREMENT_KEYS = ("code", "code_display", "value_unit")


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, exactly 0 for equal values despite rounding error."""
    is_constant = f"count({column}) > 1 AND min({column}) = max({column})"
    return expr(f"if({is_constant}, 0D, stddev_samp({column}))")


def _aggregate_statistics(measurements_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return measurements_df.groupBy(*keys).agg(
        count("*").alias("observation_count"),
        count_distinct("patient_id").alias("patient_count"),
        avg("value_quantity").alias("avg_value"),
        sample_stddev("value_quantity").alias("std_dev"),
        F.min("value_quantity").alias("min_value"),
        F.max("value_quantity").alias("max_value"),
    )


def vital_signs_summary(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute statistics per vital sign and unit, ordered by descending observation count.

    Statistics are rounded to two decimals. The approximate median is an observed value with a
    relative rank error of at most 1/`accuracy`.
    """
    vitals_df = numeric_observations(observations, VITAL_SIGNS)
    # Compute medians separately: in the same aggregation as the distinct count, Spark would build
    # and shuffle one sketch per patient.
    medians_df = vitals_df.groupBy(*MEASUREMENT_KEYS).agg(
        percentile_approx("value_quantity", 0.5, accuracy).alias("median_value")
    )
    stat_columns = ("avg_value", "std_dev", "min_value", "median_value", "max_value")
    return (
        null_safe_join(
            _aggregate_statistics(vitals_df, MEASUREMENT_KEYS),
            medians_df,
            MEASUREMENT_KEYS,
        )
        .selectExpr(
            "code",
            "code_display AS vital_sign",
            "value_unit AS unit",
            "observation_count",
            "patient_count",
            *(f"round({name}, 2) AS {name}" for name in stat_columns),
        )
        .orderBy(desc("observation_count"), "code", "vital_sign", "unit")
    )


def measurement_profile(observations: DataFrame) -> DataFrame:
    """Compute unrounded statistics and exact quartiles for every numeric measurement.

    Spark's exact percentile collects a group's values in one task. Quartiles are instead derived
    from the cumulative frequency of each distinct value, which stays distributed at any group size.
    """
    keys = ["category", *MEASUREMENT_KEYS]
    measurements_df = numeric_observations(observations)
    histogram_df = measurements_df.groupBy(*keys, "value_quantity").agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_aggregates(
        histogram_df,
        keys,
        ["value_quantity"],
        below=RunningAggregate("sum", "copies"),
        total=RunningAggregate("sum", "copies", "all"),
    ).withColumn("position", expr("coalesce(below, 0) + copies"))
    quartiles_df = ranked_df.groupBy(*keys).agg(
        *(
            expr(
                f"min(value_quantity) FILTER (WHERE 4 * position >= {q} * total) AS {name}"
            )
            for q, name in enumerate(("q1_value", "median_value", "q3_value"), start=1)
        )
    )
    return null_safe_join(
        _aggregate_statistics(measurements_df, keys), quartiles_df, keys
    ).select(
        *keys,
        "observation_count",
        "patient_count",
        "avg_value",
        "std_dev",
        "min_value",
        "q1_value",
        "median_value",
        "q3_value",
        "max_value",
    )


def harmonize_units(observations: DataFrame, conversions_df: DataFrame) -> DataFrame:
    """Convert each numeric observation to its code's standard unit, where a conversion exists."""
    rules_df = broadcast_if_small(
        conversions_df.withColumnRenamed("from_unit", "value_unit")
    )
    return (
        numeric_observations(observations)
        .join(rules_df, ["code", "value_unit"], "left")
        .selectExpr(
            "observation_id",
            "patient_id",
            "code",
            "effective_date",
            "value_quantity AS original_value",
            "value_unit AS original_unit",
            "coalesce(value_quantity * factor + addend, value_quantity) AS value",
            "coalesce(to_unit, value_unit) AS unit",
            "to_unit IS NOT NULL AS converted",
        )
    )


def approx_patient_counts(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct patients per code, by UTC month, by year and overall.

    HyperLogLog sketches are built once per month and merged for longer periods. With 2**14
    registers, the estimate has a standard error below 1%.
    """
    # Hash the ids first because the sketch ignores empty strings.
    monthly_df = (
        observations.filter("code IS NOT NULL AND effective_date IS NOT NULL")
        .groupBy("code", trunc("effective_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("patient_id"), precision).alias("patients"),
        )
    )
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        monthly_df.withColumn("period", expr(f"explode({periods})"))
        .groupBy("code", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )

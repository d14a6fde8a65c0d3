"""Age- and gender-adjusted lab baselines, using one least-squares fit per test."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from chartlake.functions.clinical import LABORATORY, MIN_BASELINE_ROWS, age_at, is_male
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.labs import with_patient_columns
from chartlake.operators.timelines import current_readings
from chartlake.session import checkpoint

MIN_RESIDUAL_SPREAD = 1e-6

_LAB_TEST_KEY = ("code", "value_unit")
_STRATUM_KEY = (*_LAB_TEST_KEY, "age", "is_male")


def adjusted_scores(
    observations: DataFrame, patients: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Return each current lab result with its `expected_value` and its residual as a `z_score`.

    The score is null for a test with effectively zero residual variance.
    """
    results = checkpoint(
        with_patient_columns(
            current_readings(observations, LABORATORY), patients, "birth_date", "gender"
        )
        .filter("birth_date IS NOT NULL")
        .select(
            "observation_id",
            *_LAB_TEST_KEY,
            "value",
            age_at(col("effective_date")).alias("age"),
            is_male().alias("is_male"),
        )
    )
    z_score = (
        f"if(spread >= {MIN_RESIDUAL_SPREAD}, (value - expected_value) / spread, NULL)"
    )
    scored = null_safe_join(
        results, broadcast_if_small(_fit_baselines(results, min_rows)), _STRATUM_KEY
    )
    return scored.selectExpr(
        *results.columns, "expected_value", f"{z_score} AS z_score"
    )


def _fit_baselines(results: DataFrame, min_rows: int) -> DataFrame:
    """Fit the expected value per test, age and gender, with the test's residual stddev as `spread`.

    With gender as a binary feature, the fit is a line through each gender's means with a shared
    slope (Frisch and Waugh, 1933). This needs no matrix inversion, so constant features are safe.
    The window functions run over pre-aggregated rows, one per age and gender.
    """
    strata = results.groupBy(*_STRATUM_KEY).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    by_test = Window.partitionBy(*_LAB_TEST_KEY)
    by_gender = Window.partitionBy(*_LAB_TEST_KEY, "is_male")

    def weighted_avg(expr: str, window: WindowSpec) -> Column:
        return F.sum(F.expr(f"n * ({expr})")).over(window) / F.sum("n").over(window)

    slope = try_divide(
        weighted_avg("years * (mean - level)", by_test),
        weighted_avg("years * years", by_test),
    )
    return (
        strata.withColumn("test_rows", F.sum("n").over(by_test))
        .filter(col("test_rows") >= min_rows)
        .withColumns(
            {
                "years": col("age") - weighted_avg("age", by_gender),
                "level": weighted_avg("mean", by_gender),
            }
        )
        .withColumn("slope", coalesce(slope, lit(0.0)))
        .withColumn("expected_value", F.expr("level + slope * years"))
        .withColumn(
            "spread",
            sqrt(weighted_avg("variance + pow(mean - expected_value, 2)", by_test)),
        )
        .select(*_STRATUM_KEY, "expected_value", "spread")
    )

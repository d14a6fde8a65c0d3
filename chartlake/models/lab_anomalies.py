"""Multivariate anomaly detection on lab results per patient-day.

Two positively correlated tests are anomalous when one is high and the other low, even if both are
within their own range. Each test is standardised by its median and IQR, pairwise correlations are
estimated from the days that have both tests, and each day is scored by the Mahalanobis distance
over only the tests observed that day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile_approx,
    sort_array,
    struct,
    to_date,
)

from chartlake.functions.clinical import LABORATORY, MIN_BASELINE_ROWS, OUTLIER_Z
from chartlake.operators.cooccurrence import generate_tiled_pairs
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.timelines import current_readings
from chartlake.session import checkpoint

# The standard normal 99th percentile: 1% of non-anomalous days exceed this score.
ANOMALY_THRESHOLD = 2.326

_STANDARD_NORMAL_IQR = 1.349
_SHRINKAGE_DAYS = 20
_MIN_EIGENVALUE = 0.02
_MAX_CELLS_PER_BATCH = 2**20


def score_lab_days(
    observations: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    max_training_z: float = 4.0,
) -> DataFrame:
    """Score each patient-day (UTC) with results for two or more tests that have a baseline.

    A test has a baseline if it occurs on at least `min_rows` patient-days and is not constant.
    Results with |z| above `max_training_z` are scored but excluded from the correlation estimates.

    `anomaly_score` converts `distance` to a z-score scale, so days with different numbers of tests
    are comparable. `discordance` is the part of the squared distance due to the correlations: it is
    positive when the values are inconsistent with each other and negative when they are consistent.
    `is_hidden` flags anomalies in which no single value is an outlier, and `main_code` is the test
    that is least consistent with the day's other results.
    """
    days = checkpoint(_standardize_daily_results(observations, min_rows))
    # Wilson-Hilferty normal approximation of the chi-squared distribution.
    variance = "2 / (9 * test_count)"
    score = (
        f"(cbrt(distance * distance / test_count) - 1 + {variance}) / sqrt({variance})"
    )
    return _with_distance(_with_panel_correlations(days, max_training_z)).selectExpr(
        "patient_id",
        "day",
        "size(results) AS test_count",
        "array_max(transform(results, r -> abs(r.z))) AS max_abs_z",
        "distance",
        "aggregate(results, distance * distance, (rest, r) -> rest - r.z * r.z) AS discordance",
        f"{score} AS anomaly_score",
        f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly",
        f"is_anomaly AND max_abs_z <= {OUTLIER_Z} AS is_hidden",
        "results[main_position].code AS main_code",
    )


def _standardize_daily_results(observations: DataFrame, min_rows: int) -> DataFrame:
    test_key = ("code", "value_unit")
    daily_means = checkpoint(
        current_readings(observations, LABORATORY)
        .groupBy("patient_id", to_date("effective_date").alias("day"), *test_key)
        .agg(avg("value").alias("value"))
    )
    scaling_stats = (
        daily_means.groupBy(*test_key)
        .agg(
            count("*").alias("days"),
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("q"),
            avg("value").alias("mean"),
            expr("if(min(value) < max(value), stddev(value), 0) AS deviation"),
        )
        .filter(f"days >= {min_rows} AND deviation > 0")
        # A mostly constant test has an IQR of zero, so fall back to its mean and stddev.
        .selectExpr(
            *test_key,
            "if(q[0] < q[2], q[1], mean) AS centre",
            f"if(q[0] < q[2], (q[2] - q[0]) / {_STANDARD_NORMAL_IQR}, deviation) AS scale",
        )
    )
    result_struct = "struct(xxhash64(code, value_unit) AS test, code, (value - centre) / scale AS z)"
    # After averaging, each test appears once per patient-day, however often it was measured.
    return (
        null_safe_join(daily_means, broadcast_if_small(scaling_stats), test_key)
        .groupBy("patient_id", "day")
        .agg(expr(f"sort_array(collect_list({result_struct})) AS results"))
        .filter("size(results) > 1")
    )


def _compute_correlations(days: DataFrame, max_training_z: float) -> DataFrame:
    """Estimate the `correlation` of each test pair `a` < `b`, shrinking rare pairs towards 0."""
    inliers = f"filter(results, r -> abs(r.z) <= {max_training_z}) AS results"
    cosine = "try_divide(ab, sqrt(aa * bb))"
    return (
        generate_tiled_pairs(days.selectExpr(inliers), "results")
        .groupBy(expr("struct(a.test AS a, b.test AS b) AS pair"))
        .agg(
            expr("sum(copies) AS n"),
            *(
                expr(f"sum(copies * {x}.z * {y}.z) AS {x}{y}")
                for x, y in ("aa", "ab", "bb")
            ),
        )
        .selectExpr(
            "pair.*",
            f"coalesce({cosine}, 0) * n / (n + {_SHRINKAGE_DAYS}) AS correlation",
        )
    )


def _with_panel_correlations(days: DataFrame, max_training_z: float) -> DataFrame:
    """Add `correlations`, the upper triangle of the correlation matrix of each day's tests.

    The triangle is built once per distinct test panel. The checkpoint lets adaptive query execution
    split the skewed join partitions of very common panels.
    """
    days = days.withColumn("panel", col("results.test"))
    matrix_entry = struct("a", "b", coalesce("correlation", lit(0.0)).alias("value"))
    panel_correlations = (
        days.select("panel")
        .distinct()
        .selectExpr("panel", "posexplode(panel) AS (row, a)")
        .selectExpr("panel", "a", "explode(slice(panel, row + 2, size(panel))) AS b")
        .join(
            checkpoint(_compute_correlations(days, max_training_z)), ["a", "b"], "left"
        )
        .groupBy("panel")
        .agg(sort_array(collect_list(matrix_entry))["value"].alias("correlations"))
    )
    return days.join(checkpoint(panel_correlations), "panel").drop("panel")


def _with_distance(days: DataFrame) -> DataFrame:
    def score_batch(batch: pa.RecordBatch, num_tests: int) -> pa.RecordBatch:
        """Score days that all have `num_tests` tests, using batched matrix operations."""
        z = batch["results"].flatten().field("z").to_numpy().reshape(-1, num_tests)
        upper_triangles = (
            batch["correlations"].flatten().to_numpy().reshape(len(batch), -1)
        )
        matrices, (a, b) = np.tile(
            np.eye(num_tests), (len(batch), 1, 1)
        ), np.triu_indices(num_tests, 1)
        matrices[:, a, b] = matrices[:, b, a] = upper_triangles
        # Clip the eigenvalues: pairwise correlation estimates may not form a positive definite matrix.
        eigenvalues, eigenvectors = np.linalg.eigh(matrices)
        scaled = eigenvectors / np.maximum(eigenvalues, _MIN_EIGENVALUE)[:, None, :]
        precision = scaled @ eigenvectors.transpose(0, 2, 1)
        weighted_z = np.einsum("dij,dj->di", precision, z)
        conditional_z = np.abs(weighted_z) / np.sqrt(np.einsum("dii->di", precision))
        scored = batch.append_column(
            "distance", pa.array(np.sqrt((weighted_z * z).sum(axis=1)))
        )
        return scored.append_column(
            "main_position", pa.array(conditional_z.argmax(axis=1), pa.int32())
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            test_counts = pc.list_value_length(batch["results"]).to_numpy()
            for num_tests in np.unique(test_counts).tolist():
                group = batch.filter(test_counts == num_tests)
                chunk_size = max(1, _MAX_CELLS_PER_BATCH // num_tests**2)
                for start in range(0, len(group), chunk_size):
                    yield score_batch(group.slice(start, chunk_size), num_tests)

    schema = days.selectExpr(
        "*", "0D AS distance", "0 AS main_position"
    ).schema.toNullable()
    return days.mapInArrow(score_batches, schema)

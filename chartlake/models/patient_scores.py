"""Predict patient scores from age, gender and condition burden.

The features have low cardinality, so training rows are first aggregated by feature combination
and the solvers iterate over that small weighted table. The fitted model is applied as a plain
column expression.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit

from chartlake.functions.clinical import SYSTOLIC_PRESSURE, is_male, is_recent
from chartlake.operators.cohorts import current_patients
from chartlake.operators.selections import living_patients, numeric_observations
from chartlake.session import checkpoint, checkpoint_with_metric

FEATURES = ("age", "is_male", "condition_count")
PRESSURE_UNIT = "mm[Hg]"


def patient_features(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build features for patients with a known age, with a deterministic 20% `is_test` split."""
    return (
        current_patients(patients, conditions, as_of)
        .filter("age IS NOT NULL")
        .withColumns(
            {"is_male": is_male(), "is_test": F.expr("crc32(patient_id) % 5 = 0")}
        )
    )


def _aggregate_training_rows(
    train_df: DataFrame, *keys: Column, **agg_exprs: Column
) -> DataFrame | None:
    """Group by features and `keys`, with the row count as `weight`. Return None if empty."""
    aggregated = train_df.groupBy(*FEATURES, *keys).agg(
        count("*").alias("weight"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    aggregated, row_count = checkpoint_with_metric(aggregated, count("*"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.transform(aggregated) if row_count else None


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (col(name).cast("double") * w for name, w in weights), lit(model.intercept)
    )


def mortality_scores(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict each patient's `probability` of being reported deceased using logistic regression."""
    features_df = checkpoint(
        patient_features(patients, conditions, as_of).selectExpr(
            "patient_id", *FEATURES, "deceased IS TRUE AS label", "is_test"
        )
    )
    aggregated = _aggregate_training_rows(
        features_df.filter("NOT is_test"), F.expr("double(label) AS label")
    )
    if aggregated is None:
        return features_df.withColumn("probability", lit(None).cast("double"))
    model = LogisticRegression(weightCol="weight", family="binomial").fit(aggregated)
    return features_df.withColumn(
        "probability", 1 / (1 + exp(-_linear_predictor(model)))
    )


def imputed_pressure(
    patients: DataFrame, conditions: DataFrame, observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the `measured` and `predicted` recent mean systolic pressure per living patient."""
    mean_pressure = (
        numeric_observations(observations)
        .filter(f"code = '{SYSTOLIC_PRESSURE}' AND value_unit = '{PRESSURE_UNIT}'")
        .filter(is_recent("effective_date", as_of))
        .groupBy("patient_id")
        .agg(avg("value_quantity").alias("measured"))
    )
    features_df = checkpoint(
        living_patients(patient_features(patients, conditions, as_of))
        .join(mean_pressure, "patient_id", "left")
        .select("patient_id", *FEATURES, "measured", "is_test")
    )
    train_df = features_df.filter("measured IS NOT NULL AND NOT is_test")
    aggregated = _aggregate_training_rows(train_df, label=avg("measured"))
    if aggregated is None:
        return features_df.withColumn("predicted", lit(None).cast("double"))
    # A small ridge penalty keeps the equations solvable when a feature is constant or collinear.
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(
        aggregated
    )
    return features_df.withColumn("predicted", _linear_predictor(model))

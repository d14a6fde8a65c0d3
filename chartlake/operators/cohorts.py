"""Risk tiers and the cohorts derived from them.

Fact tables are always aggregated to one row per patient before joining to the patient table, so
a patient with millions of rows does not skew the joins.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    when,
    year,
)

from chartlake.functions.clinical import (
    HEART_RATE,
    RECENT_DAYS,
    DEFAULT_RISK_RULES,
    SYSTOLIC_PRESSURE,
    TEMPERATURE,
    VITAL_SIGNS,
    RiskRules,
    age_at,
    is_living,
    is_recent,
)
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.running import with_rank
from chartlake.operators.selections import (
    active_conditions,
    living_patients,
    numeric_observations,
    recent_vitals,
)
from chartlake.operators.versions import latest_rows

TRACKED_VITALS = {
    "last_temp_c": TEMPERATURE,
    "last_heart_rate": HEART_RATE,
    "last_systolic_bp": SYSTOLIC_PRESSURE,
}
FUNNEL_STEPS = ("registered", "living", "age", "conditions", "recent_vitals")


def active_code_counts(conditions: DataFrame) -> DataFrame:
    """Count distinct active codes as `condition_count` for each patient with active conditions."""
    by_patient = active_conditions(conditions).groupBy("patient_id")
    return by_patient.agg(count_distinct("code").alias("condition_count"))


def condition_names(conditions: DataFrame, limit: int = 10) -> DataFrame:
    """Collect each patient's first `limit` distinct active condition names into `conditions`.

    Patients without active conditions are omitted.
    """
    # Spark also applies the rank limit before the shuffle, so no list grows beyond `limit`.
    name_window = Window.partitionBy("patient_id").orderBy(
        asc_nulls_last("code_display")
    )
    return (
        active_conditions(conditions)
        .select("patient_id", "code_display")
        .distinct()
        .withColumn("place", row_number().over(name_window))
        .filter(col("place") <= limit)
        .groupBy("patient_id")
        .agg(sort_array(collect_list("code_display")).alias("conditions"))
    )


def condition_burden(conditions: DataFrame) -> DataFrame:
    """Return each patient's active condition count and first ten condition names."""
    return active_code_counts(conditions).join(
        condition_names(conditions), "patient_id"
    )


def vitals_pivot(
    observations: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Pivot recent vitals into one row per patient.

    Despite their established names, the `last_` columns hold the maximum over the period, not the
    latest value. Only `last_vital_date` is the latest.
    """
    max_exprs = (
        expr(
            f"max(value_quantity) FILTER (WHERE code = '{code}' "
            f"AND abs(value_quantity) < double('inf')) AS {name}"
        )
        for name, code in TRACKED_VITALS.items()
    )
    by_patient = recent_vitals(observations, as_of, days).groupBy("patient_id")
    return by_patient.agg(*max_exprs, F.max("effective_date").alias("last_vital_date"))


def risk_candidates(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every patient row with `age` and `condition_count` (null if no active conditions)."""
    demographics = patients.select(
        "patient_id", "gender", age_at(as_of).alias("age"), "city", "state"
    )
    return demographics.join(active_code_counts(conditions), "patient_id", "left")


def top_by_condition_count(candidates: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top `limit` candidates by condition count, breaking ties by oldest first."""
    sort_keys = (
        desc("condition_count"),
        desc("age"),
        "patient_id",
        "gender",
        "city",
        "state",
    )
    return candidates.orderBy(*sort_keys).limit(limit)


def with_chart_summary(
    candidates: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Add each candidate's condition names and recent vitals, or nulls if there are none."""
    vitals = vitals_pivot(observations, as_of).select(
        "patient_id", "last_systolic_bp", "last_heart_rate", "last_vital_date"
    )
    with_conditions = candidates.join(condition_names(conditions), "patient_id", "left")
    return with_conditions.join(vitals, "patient_id", "left")


def risk_tiers(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Return every living patient row with its condition burden, recent vitals and risk tier."""
    candidates = risk_candidates(living_patients(patients), conditions, as_of)
    enriched = with_chart_summary(candidates, conditions, observations, as_of)
    return enriched.withColumn("risk_tier", rules.tier())


def risk_cohort(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
    limit: int = 100,
) -> DataFrame:
    """Return the top `limit` rows of `risk_tiers` by condition count.

    Ranking needs only counts and ages, so condition names and vitals are computed only for the
    selected patients, and observations are scanned without being shuffled.
    """
    candidates = risk_candidates(living_patients(patients), conditions, as_of)
    cohort = broadcast_if_small(top_by_condition_count(candidates, limit))
    cohort_facts = (
        df.join(cohort, "patient_id", "semi") for df in (conditions, observations)
    )
    enriched = with_chart_summary(cohort, *cohort_facts, as_of)
    return top_by_condition_count(enriched.withColumn("risk_tier", rules.tier()), limit)


def current_patients(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest loaded row per patient, with `age` and `condition_count` (0 if none)."""
    return (
        latest_rows(patients)
        .join(active_code_counts(conditions), "patient_id", "left")
        .fillna(0, ["condition_count"])
        .withColumn("age", age_at(as_of))
    )


def funnel_progress(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Return the `last_step` each patient reaches, as a 1-based index into `FUNNEL_STEPS`."""
    vital_counts = recent_vitals(observations, as_of).groupBy("patient_id").count()
    criteria = (
        is_living(),
        col("age") >= rules.high_age,
        col("condition_count") >= rules.high_conditions,
        col("count") > 0,
    )
    steps_passed = lit(0)
    for criterion in reversed(criteria):
        steps_passed = when(criterion, steps_passed + 1).otherwise(0)
    return (
        current_patients(patients, conditions, as_of)
        .join(vital_counts, "patient_id", "left")
        .select("patient_id", (steps_passed + 1).alias("last_step"))
    )


def funnel_counts(progress: DataFrame) -> DataFrame:
    """Count the patients remaining and removed at each step of `funnel_progress`."""
    steps_sql = ", ".join(
        f"""struct(
            {step} AS step,
            '{criterion}' AS criterion,
            count_if(last_step >= {step}) AS patient_count,
            count_if(last_step = {step - 1}) AS removed_count)"""
        for step, criterion in enumerate(FUNNEL_STEPS, start=1)
    )
    return progress.selectExpr(f"array({steps_sql}) AS steps").selectExpr(
        "inline(steps)"
    )


def care_gaps(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Find tracked vital signs with no recent reading for living patients at elevated risk."""
    codes = list(TRACKED_VITALS.values())
    last_readings = (
        numeric_observations(observations, VITAL_SIGNS)
        .filter(col("code").isin(codes))
        .groupBy("patient_id")
        .agg(
            *(
                expr(f"max(if(code = '{c}', effective_date, NULL)) AS `{c}`")
                for c in codes
            )
        )
    )
    return (
        living_patients(current_patients(patients, conditions, as_of))
        .filter(col("condition_count") >= rules.medium_conditions)
        .join(last_readings, "patient_id", "left")
        .unpivot(["patient_id", "condition_count"], codes, "code", "last_measured_at")
        .filter(isnull("last_measured_at") | ~is_recent("last_measured_at", as_of))
        .select("patient_id", "code", "condition_count", "last_measured_at")
    )


def matched_controls(
    patients: DataFrame,
    conditions: DataFrame,
    as_of: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Match each living high-risk patient to a low-risk one of the same gender and birth year.

    Cases and controls are ranked by id within each stratum and joined on rank. This matches
    without replacement, pairs as many cases as possible, and avoids enumerating candidate pairs.
    """
    stratum = ["gender", "birth_year"]
    eligible = (
        living_patients(current_patients(patients, conditions, as_of))
        .select(
            "patient_id",
            "gender",
            year("birth_date").alias("birth_year"),
            rules.tier().alias("tier"),
        )
        .filter("tier <> 'MEDIUM'")
    )
    ranked = with_rank(eligible, [*stratum, "tier"], ["patient_id"], "place")
    cases = ranked.filter("tier = 'HIGH'").selectExpr(
        "patient_id AS case_id", *stratum, "place"
    )
    controls = ranked.filter("tier = 'LOW'").selectExpr(
        "patient_id AS control_id", *stratum, "place"
    )
    matched = cases.join(controls, [*stratum, "place"], "left")
    return matched.select("case_id", *stratum, "control_id")

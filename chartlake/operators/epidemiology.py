"""Conditions over time: episodes, prevalence, incidence and survival.

Rows are aggregated by day, month or year before any window function is applied, so the size of a
window partition is bounded by the date range rather than the input row count.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    least,
    lit,
    product,
    to_date,
    year,
)

from chartlake.operators.versions import latest_rows

# Sentinel end for ongoing conditions: an epoch day greater than any valid date.
_OPEN_END_SENTINEL = 2**31


def first_onsets(conditions: DataFrame) -> DataFrame:
    """Return the `first_onset` per patient and code, across all rows regardless of status."""
    onsets_df = conditions.filter("code IS NOT NULL AND onset_date IS NOT NULL")
    return onsets_df.groupBy("patient_id", "code").agg(
        F.min("onset_date").alias("first_onset")
    )


def _condition_intervals(conditions: DataFrame) -> DataFrame:
    """Return the latest version of each condition, if it has a code and spans at least one day."""
    return latest_rows(conditions).filter(
        "code IS NOT NULL AND onset_date <= coalesce(abatement_date, onset_date)"
    )


def build_episodes(conditions: DataFrame) -> DataFrame:
    """Merge overlapping intervals per patient and code. Ongoing episodes have a null end date."""
    intervals_df = (
        _condition_intervals(conditions)
        .groupBy("patient_id", "code", "onset_date")
        .agg(
            expr(
                f"max(coalesce(unix_date(abatement_date), {_OPEN_END_SENTINEL})) AS last_day"
            ),
            expr("count(*) AS record_count"),
        )
    )
    onset_window = Window.partitionBy("patient_id", "code").orderBy("onset_date")
    max_previous_end = F.max("last_day").over(
        onset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = expr("count_if(unix_date(onset_date) > reach)").over(onset_window)
    return (
        intervals_df.withColumn("reach", max_previous_end)
        .withColumn("episode_number", (gap_count + 1).cast("int"))
        .groupBy("patient_id", "code", "episode_number")
        .agg(
            expr("min(onset_date) AS episode_start"),
            expr(
                f"date_from_unix_date(int(nullif(max(last_day), {_OPEN_END_SENTINEL}))) AS episode_end"
            ),
            expr("sum(record_count) AS record_count"),
        )
    )


def monthly_prevalence(conditions: DataFrame, as_of: datetime) -> DataFrame:
    """Count the patients with each code on the first day of every month up to `as_of`.

    A patient's episodes are disjoint, so each contributes +1 in its first month and -1 after its
    last. Only the running total is exploded into months, not the patient rows.
    """

    def month_index_expr(date_expr: str) -> str:
        return f"(12 * year({date_expr}) + month({date_expr}) - 1)"

    month_ranges_df = (
        build_episodes(conditions)
        .selectExpr(
            "code",
            f"{month_index_expr('date_sub(episode_start, 1)')} + 1 AS first_month",
            f"least({month_index_expr('episode_end')}, {12 * as_of.year + as_of.month - 1})"
            " AS last_month",
        )
        .filter("first_month <= last_month")
    )
    deltas_df = (
        month_ranges_df.selectExpr(
            "code", "stack(2, first_month, 1, last_month + 1, -1) AS (since, change)"
        )
        .groupBy("code", "since")
        .agg(F.sum("change").alias("change"))
    )
    month_window = Window.partitionBy("code").orderBy("since")
    return (
        deltas_df.withColumn("patient_count", F.sum("change").over(month_window))
        .withColumn("next_change", lead("since").over(month_window))
        .filter("patient_count > 0")
        .withColumn("number", expr("explode(sequence(since, next_change - 1))"))
        .selectExpr(
            "code",
            "add_months(DATE '2000-01-01', number - 12 * 2000) AS month_start",
            "patient_count",
        )
    )


def incidence(patients: DataFrame, conditions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute first diagnoses per 1,000 patients at risk, by code and year.

    The at-risk population is the patients alive during the year, excluding those diagnosed in an
    earlier year.
    """
    lifespans_df = (
        latest_rows(patients)
        .selectExpr(
            "patient_id",
            "year(birth_date) AS born",
            f"least(year(deceased_date), {as_of.year}) AS last_alive",
        )
        .filter("born <= last_alive")
    )
    population_df = (
        lifespans_df.groupBy("born", "last_alive")
        .count()
        .selectExpr("explode(sequence(born, last_alive)) AS onset_year", "count")
        .groupBy("onset_year")
        .agg(F.sum("count").alias("alive"))
    )
    events_df = (
        first_onsets(conditions)
        .withColumn("diagnosed", year("first_onset"))
        .join(lifespans_df, "patient_id")
        .filter("diagnosed <= last_alive")
        .selectExpr(
            "code",
            """stack(3,
                diagnosed, int(diagnosed >= born), 0,
                greatest(diagnosed + 1, born), 0, 1,
                last_alive + 1, 0, -1) AS (onset_year, is_new, change)""",
        )
    )
    known_cases = F.sum("change").over(Window.partitionBy("code").orderBy("onset_year"))
    return (
        events_df.groupBy("code", "onset_year")
        .agg(F.sum("is_new").alias("new_patients"), F.sum("change").alias("change"))
        .withColumn("known_cases", known_cases)
        .filter("new_patients > 0")
        .join(population_df, "onset_year")
        .selectExpr(
            "code",
            "onset_year",
            "new_patients",
            "alive - known_cases AS at_risk",
            "1000D * new_patients / at_risk AS rate_per_1000",
        )
    )


def survival_after_onset(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier curve from first diagnosis per code, censored at `as_of`.

    Deceased patients without a date of death are excluded because their survival time is unknown.
    """
    censor_date = to_date(lit(as_of))
    outcomes_df = (
        latest_rows(patients)
        .filter("deceased IS NOT TRUE OR deceased_date IS NOT NULL")
        .select(
            "patient_id",
            (col("deceased_date") <= censor_date).alias("died"),
            least("deceased_date", censor_date).alias("ended"),
        )
    )
    event_counts_df = (
        first_onsets(conditions)
        .join(outcomes_df, "patient_id")
        .filter("first_onset <= ended")
        .groupBy("code", datediff("ended", "first_onset").alias("days"))
        .agg(count("*").alias("leaving"), count_if("died").alias("deaths"))
    )
    code_window = Window.partitionBy("code")
    survival_probability = product(expr("1 - deaths / at_risk")).over(
        code_window.orderBy("days")
    )
    return (
        event_counts_df.withColumn(
            "at_risk", F.sum("leaving").over(code_window.orderBy(desc("days")))
        )
        .filter("deaths > 0")
        .select(
            "code", "days", "at_risk", "deaths", survival_probability.alias("survival")
        )
    )

"""Test boundary cases in the business rules of the five reports."""

from datetime import date, timedelta

from chartlake import schemas
from chartlake.operators import cohorts, labs, measurements, population
from chartlake.queries import AS_OF
from chartlake.sources.warehouse import Warehouse
from tests.support import column, make_df, make_conditions_df, collect_rows, utc


def make_observations(category, code, values, **columns):
    return [
        {"category": category, "code": code, "value_quantity": v, **columns}
        for v in values
    ]


def test_age_is_calendar_year_difference(spark):
    patients = make_df(spark, "patients", [{"birth_date": date(2000, 12, 31)}])
    assert column(
        population.summarize_demographics(patients, utc(2001, 1, 1)), "avg_age"
    ) == [1.0]


def test_prevalence_requires_ten_patients_and_halves_on_duplicate_load(spark):
    code_sets = {f"p{n}": ["ten", "nine"][: 2 - (n == 0)] for n in range(10)}
    conditions = make_conditions_df(spark, code_sets)
    patients = make_df(
        spark, "patients", [{"patient_id": patient} for patient in code_sets]
    )
    for loaded_patients, expected_pct in (
        (patients, 100.0),
        (patients.union(patients), 50.0),
    ):
        report = population.condition_prevalence(loaded_patients, conditions, AS_OF)
        assert report.select("code", "prevalence_pct").collect() == [
            ("ten", expected_pct)
        ]


def test_top_conditions_break_ties_by_code(spark):
    codes = [f"{n:02d}" for n in range(26)]
    conditions = make_conditions_df(spark, {f"p{n}": codes for n in range(10)})
    patients = make_df(spark, "patients", [{"patient_id": f"p{n}"} for n in range(10)])
    report = population.condition_prevalence(patients, conditions, AS_OF)
    assert column(report, "code") == codes[:25]


def test_median_is_not_interpolated(spark):
    rows = make_observations(
        "vital-signs", "a", [1.0, 2.0, 3.0, 4.0]
    ) + make_observations("vital-signs", "b", [7.0])
    stats_a, stats_b = collect_rows(
        measurements.vital_signs_summary(make_df(spark, "observations", rows))
    )
    assert (stats_a["median_value"], stats_a["std_dev"], stats_b["std_dev"]) == (
        2.0,
        1.29,
        None,
    )


def test_outliers_require_fifty_results_and_nonzero_variance(spark):
    rows = make_observations("laboratory", "enough", [1.0] * 49 + [-9.0])
    rows += make_observations("laboratory", "too few", [1.0] * 48 + [9.0])
    rows += make_observations("laboratory", "constant", [0.1] * 50)
    report = labs.abnormal_results(make_df(spark, "observations", rows))
    assert report.select("code", "value", "flag").collect() == [("enough", -9.0, "LOW")]


def test_results_are_scored_across_units_and_z_score_of_two_is_normal(spark):
    rows = make_observations("laboratory", "x", [-1.0, 0.0, 1.0], value_unit="g")
    rows += make_observations("laboratory", "x", [2.0, 2.5], value_unit="mg")
    scored = labs.compute_z_scores(
        make_df(spark, "observations", rows), min_rows=3
    ).filter("NOT own_baseline")
    assert dict(scored.select("z_score", "flag").collect()) == {
        2.0: "NORMAL",
        2.5: "HIGH",
    }


def test_recent_vitals_use_max_value_and_include_future_dates(spark):
    cutoff = AS_OF - timedelta(days=365)
    future = utc(2030, 1, 1)
    timestamps = {
        200.0: cutoff - timedelta(microseconds=1),
        120.0: cutoff,
        70.0: future,
    }
    rows = [
        make_observations("vital-signs", "8867-4", [v], effective_date=t)[0]
        for v, t in timestamps.items()
    ]
    [vitals] = collect_rows(
        cohorts.vitals_pivot(make_df(spark, "observations", rows), AS_OF)
    )
    assert (vitals["last_heart_rate"], vitals["last_vital_date"]) == (120.0, future)


def test_risk_cohort_tiers_and_sort_order(spark):
    cases = [
        (5, 1960, "HIGH"),
        (5, 1961, "MEDIUM"),
        (5, None, "MEDIUM"),
        (3, 1935, "MEDIUM"),
        (2, 1935, "LOW"),
        (0, 1935, "LOW"),
    ]
    patients = [
        {"patient_id": str(-n), "birth_date": birth_year and date(birth_year, 6, 1)}
        for n, (_, birth_year, _) in enumerate(cases)
    ]
    conditions = make_conditions_df(
        spark, {str(-n): range(c[0]) for n, c in enumerate(cases)}
    )
    cohort = cohorts.risk_cohort(
        make_df(spark, "patients", patients),
        conditions,
        make_df(spark, "observations", []),
        AS_OF,
    )
    actual = cohort.select("condition_count", "risk_tier").collect()
    assert actual == [(count or None, tier) for count, _, tier in cases]


def test_funnel_writes_study_cohort_table(open_snapshot, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    snapshot = open_snapshot("sf0.01")
    last_step = max(snapshot.query("cohort_funnel"), key=lambda row: row["step"])
    stored_cohort = warehouse.table(
        "study_cohort", schemas.schema(patient_id=schemas.STRING)
    ).read()
    high_risk_ids = {
        r["patient_id"]
        for r in snapshot.query("risk_tiers")
        if r["risk_tier"] == "HIGH"
    }
    cohort_ids = column(stored_cohort, "patient_id")
    assert (
        0
        < len(cohort_ids)
        == len(high_risk_ids.intersection(cohort_ids))
        == last_step["patient_count"]
    )

"""Test models against NumPy reference fits and held-out or synthetic ground truth."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from chartlake.models.lab_anomalies import score_lab_days
from chartlake.models.next_conditions import suggest_conditions
from chartlake.models.patient_scores import imputed_pressure, mortality_scores
from chartlake.models.phenotypes import cluster_phenotypes
from chartlake.queries import AS_OF
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    collect_code_sets,
    column,
    make_df,
    make_conditions_df,
    is_test_patient,
    collect_rows,
    settings,
    utc,
)

FEATURES = "age, (gender = 'male') IS TRUE AS is_male, condition_count"


def build_design_matrix(rows, feature_names=("age", "is_male", "condition_count")):
    return np.array([[1.0, *(row[name] for name in feature_names)] for row in rows])


def with_train_test_split(rows):
    return [row | {"is_test": is_test_patient(row["patient_id"])} for row in rows]


def log_loss(probabilities, labels):
    return -np.log(
        np.where(labels, probabilities, 1 - probabilities).clip(1e-15)
    ).mean()


def test_mortality_log_loss_matches_reference_logistic_regression(snapshot):
    scored = snapshot.query("mortality_model")
    probabilities = np.array([row.pop("probability") for row in scored])
    patients_sql = (
        f"SELECT patient_id, {FEATURES}, deceased IS TRUE AS label FROM people"
    )
    assert_same_rows(
        scored,
        with_train_test_split(snapshot.sql(f"{patients_sql} WHERE age IS NOT NULL")),
    )
    if not scored:
        return
    x = build_design_matrix(scored)
    y = np.array([row["label"] for row in scored])
    train = ~np.array([row["is_test"] for row in scored])
    weights = np.zeros(4)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-(x @ weights).clip(-50, 50)))
        hessian = (x[train].T * (fitted * (1 - fitted))[train]) @ x[train]
        weights += np.linalg.lstsq(hessian, x[train].T @ (y - fitted)[train])[0]
    for mask in (train, ~train):
        assert (
            log_loss(probabilities[mask], y[mask])
            <= log_loss(fitted[mask], y[mask]) + 0.002
        )


def test_imputed_pressure_matches_least_squares_fit(snapshot):
    scored = snapshot.query("impute_vitals")
    predicted = [row.pop("predicted") for row in scored]
    patients = snapshot.sql(f"""SELECT patient_id, {FEATURES}, (
            SELECT avg(value_quantity) FROM numeric_rows n
            WHERE n.patient_id = people.patient_id AND code = '8480-6' AND value_unit = 'mm[Hg]'
                AND effective_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00') AS measured
        FROM people WHERE age IS NOT NULL AND deceased IS NOT TRUE""")
    assert_same_rows(scored, with_train_test_split(patients))
    if train := [
        row for row in scored if row["measured"] is not None and not row["is_test"]
    ]:
        weights = np.linalg.lstsq(
            build_design_matrix(train), [row["measured"] for row in train]
        )[0]
        assert predicted == pytest.approx(
            build_design_matrix(scored) @ weights, abs=0.01
        )


@pytest.mark.parametrize("training_patients", [0, 1, 3])
def test_models_handle_empty_or_tiny_training_sets(spark, training_patients):
    candidate_ids = [f"p{n}" for n in range(30)]
    ids = [next(filter(is_test_patient, candidate_ids))]
    ids += [pid for pid in candidate_ids if not is_test_patient(pid)][
        :training_patients
    ]
    reading = {"code": "8480-6", "value_unit": "mm[Hg]", "effective_date": AS_OF}
    tables = {
        "patients": [
            {"patient_id": pid, "birth_date": date(1980, 1, 1)} for pid in ids
        ],
        "conditions": [],
        "observations": [
            reading | {"patient_id": pid, "value_quantity": 120.0} for pid in ids
        ],
    }
    patients, conditions, observations = (
        make_df(spark, *table) for table in tables.items()
    )
    probabilities = column(mortality_scores(patients, conditions, AS_OF), "probability")
    pressures = column(
        imputed_pressure(patients, conditions, observations, AS_OF), "predicted"
    )
    assert probabilities == pytest.approx(
        [0 if training_patients else None] * len(ids), abs=1e-3
    )
    assert pressures == pytest.approx([120 if training_patients else None] * len(ids))


def test_adjusted_baselines_match_least_squares_fit(snapshot):
    rows_by_lab_test = defaultdict(list)
    for row in snapshot.sql("""SELECT observation_id, code, value_unit, value,
            year(effective_date) - year(birth_date) AS age, (gender = 'male') IS TRUE AS is_male
        FROM current_readings JOIN current_patients USING (patient_id)
        WHERE category = 'laboratory' AND birth_date IS NOT NULL"""):
        rows_by_lab_test[row["code"], row["value_unit"]].append(row)
    expected = []
    for rows in (rows for rows in rows_by_lab_test.values() if len(rows) >= 50):
        x = build_design_matrix(rows, ("age", "is_male"))
        y = np.array([row["value"] for row in rows])
        fitted = x @ np.linalg.lstsq(x, y)[0]
        rmse = np.sqrt(np.mean((y - fitted) ** 2))
        for row, prediction in zip(rows, fitted, strict=True):
            z = (row["value"] - prediction) / rmse if rmse >= 1e-6 else None
            expected.append(row | {"expected_value": prediction, "z_score": z})
    assert_same_rows(snapshot.query("adjusted_lab_baselines"), expected)


def test_phenotype_clustering_converges(snapshot):
    code_sets = collect_code_sets(snapshot)
    rows = snapshot.query("patient_phenotypes")
    condition_counts = sorted(
        (row["patient_id"], row["condition_count"]) for row in rows
    )
    assert condition_counts == sorted(
        (patient, len(codes)) for patient, codes in code_sets.items()
    )
    if not rows:
        return
    row_codes = [code_sets[r["patient_id"]] for r in rows]
    clusters = np.array([r["cluster"] for r in rows])
    assert set(clusters) == set(range(6))
    assert len(set(zip(row_codes, clusters, strict=True))) == len(set(row_codes))

    vocabulary = sorted(set().union(*row_codes))
    vectors = np.array(
        [[(c in codes) / len(codes) ** 0.5 for c in vocabulary] for codes in row_codes]
    )
    centroids = [vectors[clusters == k].mean(axis=0) for k in range(6)]
    distances = np.stack(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99


@pytest.mark.parametrize(
    "sets", [{"a": "x", "b": "x"}, {"a": "x", "b": "xy", "c": "z"}]
)
def test_one_cluster_per_code_set_when_fewer_sets_than_clusters(spark, sets):
    rows = collect_rows(cluster_phenotypes(make_conditions_df(spark, sets)))
    assert len({row["cluster"] for row in rows}) == len(set(sets.values()))
    assert [row["distance"] for row in rows] == pytest.approx([0] * len(sets), abs=1e-6)


def test_suggestions_are_top_scoring_candidates(snapshot):
    known_codes = collect_code_sets(
        snapshot, "first_onsets WHERE first_onset < DATE '2024-01-15'"
    )
    patient_counts = Counter(code for codes in known_codes.values() for code in codes)
    pair_counts = Counter(
        (a, b) for codes in known_codes.values() for a in codes for b in codes
    )
    suggested = defaultdict(list)
    for row in sorted(
        snapshot.query("next_condition_model"), key=lambda r: r["suggestion_rank"]
    ):
        suggested[row["patient_id"]].append(row["code"])
        assert row["suggestion_rank"] == len(set(suggested[row["patient_id"]]))

    assert set(suggested) <= set(known_codes)
    for patient, codes in known_codes.items():
        scores = {
            c: sum(pair_counts[k, c] / patient_counts[k] for k in codes)
            for c in set(patient_counts) - codes
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [scores[code] for code in suggested[patient]] == pytest.approx(
            top_scores, abs=1e-6
        )


def test_large_scale_suggestions_match_matrix_implementation(spark, open_snapshot):
    snapshot = open_snapshot("sf0.01")
    matrix_rows = snapshot.query("next_condition_model")
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_rows(snapshot.query("next_condition_model"), matrix_rows)


def test_suggestions_predict_held_out_conditions(spark):
    # Ten groups of six codes. Each pair in a group is followed by each of its remaining codes.
    sequences = list(permutations("abcdef", 3))
    histories = [
        [f"{group}{k}" for k in sequence]
        for group in range(10)
        for sequence in sequences
    ]
    rows, held_out = [], {}
    for index, history in enumerate(histories):
        *prior_codes, held_out[str(index)] = history
        onsets = dict.fromkeys(prior_codes, date(2020, 1, 1)) | {
            held_out[str(index)]: date(2024, 1, 1)
        }
        rows += [
            {"patient_id": str(index), "code": c, "onset_date": d}
            for c, d in onsets.items()
        ]
    rows.append({"patient_id": "0", "code": "unseen", "onset_date": date(2024, 1, 1)})
    suggested = collect_rows(
        suggest_conditions(make_df(spark, "conditions", rows), date(2024, 1, 1))
    )
    assert sum(row["code"] == held_out[row["patient_id"]] for row in suggested) == len(
        held_out
    )
    assert "unseen" not in {row["code"] for row in suggested}


def test_detects_discordant_lab_values_within_normal_range(spark):
    rng = np.random.default_rng(1)
    correlations = [[1, 0.95, 0], [0.95, 1, 0], [0, 0, 1]]
    inliers = rng.multivariate_normal([0, 0, 0], correlations, 2000)
    lab_days = {f"usual{n}": z for n, z in enumerate(inliers)}
    lab_days |= {f"odd{n}": [1.2, -1.2, 0.0] for n in range(10)} | {
        "concordant": [1.5, 1.5, 0.0]
    }
    rows = [
        {"patient_id": patient, "code": code, "value_quantity": 50 + scale * z}
        | {"category": "laboratory", "effective_date": utc(2024, 1, 1)}
        for index, (patient, z_scores) in enumerate(lab_days.items())
        for code, scale, z in zip(
            "ABC"[: 2 + index % 2], (1, 30, 5), z_scores, strict=False
        )
    ]
    result = score_lab_days(make_df(spark, "observations", rows))
    scored = {row["patient_id"]: row for row in collect_rows(result)}

    assert set(scored) == set(lab_days)
    outliers = [row for patient, row in scored.items() if patient.startswith("odd")]
    assert all(row["is_hidden"] and row["main_code"] in "AB" for row in outliers)
    assert not scored["concordant"]["is_anomaly"]
    assert (
        scored["concordant"]["discordance"]
        < 0
        < min(row["discordance"] for row in outliers)
    )
    assert sum(row["is_anomaly"] for row in scored.values()) - len(
        outliers
    ) < 0.03 * len(lab_days)


def test_scores_sparse_lab_tests_and_excludes_constant_ones(spark):
    rows = [
        {"patient_id": str(n), "code": code, "value_quantity": float(value)}
        | {"category": "laboratory", "effective_date": utc(2024, 1, 1)}
        for n in range(500)
        for code, value in {
            "usual": n % 17,
            "sparse": n * (n % 5 == 0),
            "constant": 0.1,
        }.items()
    ]
    assert (
        column(score_lab_days(make_df(spark, "observations", rows)), "test_count")
        == [2] * 500
    )


def test_every_lab_day_gets_a_finite_score(snapshot):
    expected = snapshot.sql("""SELECT patient_id, day, count(*) AS test_count FROM (
            SELECT * FROM (
                SELECT patient_id, effective_date::DATE AS day, code, value_unit, avg(value) AS mean
                FROM current_readings WHERE category = 'laboratory' GROUP BY ALL)
            WINDOW test AS (PARTITION BY code, value_unit)
            QUALIFY count(*) OVER test >= 50 AND min(mean) OVER test < max(mean) OVER test)
        GROUP BY ALL HAVING test_count > 1""")
    rows = snapshot.query("multivariate_lab_anomalies")
    assert_same_rows([dict(list(row.items())[:3]) for row in rows], expected)
    assert all(np.isfinite(row["anomaly_score"]) for row in rows)

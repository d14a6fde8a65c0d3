"""Test approximate aggregations and searches against exact brute-force results."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from chartlake.operators import similarity
from chartlake.operators.communities import comorbidity_communities
from chartlake.operators.similarity import candidate_pairs, similar_patients
from chartlake.session import create_local_df, scratch_table
from tests.support import collect_code_sets, make_conditions_df, collect_rows, settings


def get_values_near_rank(sorted_values, rank, tolerance):
    """Return the values whose 1-based rank is within `tolerance` of `rank`."""
    return sorted_values[
        max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
    ]


def test_vital_signs_summary(snapshot):
    groups = snapshot.sql(
        """SELECT [code, code_display, value_unit] AS key, count(DISTINCT patient_id) AS patients,
            list_sort(list(value_quantity)) AS ranked FROM vital_rows GROUP BY ALL"""
    )
    summary = snapshot.query("vital_signs_summary")
    counts = [row["observation_count"] for row in summary]
    assert counts == sorted((len(group["ranked"]) for group in groups), reverse=True)

    by_key = {(row["code"], row["vital_sign"], row["unit"]): row for row in summary}
    for group in groups:
        row, sorted_values = by_key[tuple(group["key"])], group["ranked"]
        n = len(sorted_values)
        assert (row["observation_count"], row["patient_count"]) == (
            n,
            group["patients"],
        )
        actual = [
            row[name] for name in ("avg_value", "std_dev", "min_value", "max_value")
        ]
        std_dev = statistics.stdev(sorted_values) if n > 1 else None
        expected = [
            statistics.fmean(sorted_values),
            std_dev,
            sorted_values[0],
            sorted_values[-1],
        ]
        assert actual == pytest.approx(expected, abs=0.00501)
        medians = get_values_near_rank(sorted_values, (n + 1) / 2, 0.001 * n + 1)
        assert any(abs(row["median_value"] - median) < 0.00501 for median in medians)


def test_patient_counts(snapshot):
    exact = snapshot.sql(
        """SELECT code, period, count(*) AS row_count, count(DISTINCT patient_id) AS patients
        FROM (SELECT *, strftime(effective_date, '%Y-%m') AS month,
                unnest([month, month[:4], 'all']) AS period FROM observations)
        WHERE code IS NOT NULL AND effective_date IS NOT NULL GROUP BY ALL"""
    )
    estimates = snapshot.query("approx_patient_counts")
    assert len(estimates) == len(exact)
    by_key = {(row["code"], row["period"]): row for row in estimates}
    for row in exact:
        estimate = by_key[row["code"], row["period"]]
        assert estimate["row_count"] == row["row_count"]
        assert estimate["approx_patients"] == pytest.approx(row["patients"], rel=0.03)


def test_lab_intervals(snapshot):
    groups = snapshot.sql(
        """SELECT [code, value_unit, gender] AS key, list_sort(list(value_quantity)) AS ranked
        FROM lab_rows LEFT JOIN current_patients USING (patient_id)
        WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) >= 50"""
    )
    intervals = snapshot.query("approx_lab_intervals")
    assert len(intervals) == len(groups)
    by_key = {(row["code"], row["value_unit"], row["gender"]): row for row in intervals}
    for group in groups:
        row, n = by_key[tuple(group["key"])], len(group["ranked"])
        assert row["result_count"] == n
        for name, quantile in {
            "low_value": 0.025,
            "median_value": 0.5,
            "high_value": 0.975,
        }.items():
            assert row[name] in get_values_near_rank(
                group["ranked"], math.ceil(quantile * n), 0.001 * n + 1
            )


def assert_similar_pairs_near_optimal(rows, code_sets):
    def jaccard(a, b):
        return len(code_sets[a] & code_sets[b]) / len(code_sets[a] | code_sets[b])

    eligible = [patient for patient, codes in code_sets.items() if len(codes) > 1]
    best_scores = {
        a: max((jaccard(a, b) for b in eligible if b != a), default=0) for a in eligible
    }
    assert len({row["patient_id"] for row in rows}) == len(rows)
    for patient, neighbour, score in (row.values() for row in rows):
        assert neighbour != patient and neighbour in best_scores
        assert score == jaccard(patient, neighbour) >= 0.5
    near_optimal_count = sum(
        row["similarity"] >= best_scores[row["patient_id"]] - 0.1 for row in rows
    )
    assert near_optimal_count >= 0.97 * sum(
        value >= 0.5 for value in best_scores.values()
    )


def test_similar_patients(snapshot):
    assert_similar_pairs_near_optimal(
        snapshot.query("similar_patients"), collect_code_sets(snapshot)
    )


def test_similar_patients_handles_large_code_sets(spark):
    rng, code_sets = random.Random(1), {}
    for cluster, size in enumerate([4, 9, 12, 16, 25, 45, 90, 150, 900]):
        pool = rng.sample(range(3 * size), size + size // 3)
        for member in range(8):
            code_sets[f"{cluster}-{member}"] = set(
                rng.sample(pool, size - rng.randrange(size // 3 + 1))
            )
    assert_similar_pairs_near_optimal(
        collect_rows(similar_patients(make_conditions_df(spark, code_sets))), code_sets
    )


def test_finds_near_duplicates_among_many_smaller_sets_of_common_codes(spark):
    rng = random.Random(1)

    def sample_codes(size):
        return sorted(range(22), key=lambda code: rng.expovariate(1 / (code + 5)))[
            :size
        ]

    code_sets = {f"small-{n}": set(sample_codes(9)) for n in range(1500)}
    for pair_id in range(15):
        codes = sample_codes(17)
        code_sets |= {
            f"twin-{pair_id}-a": set(codes[1:]),
            f"twin-{pair_id}-b": set(codes[:-1]),
        }
    rows = collect_rows(similar_patients(make_conditions_df(spark, code_sets)))
    near_duplicate_scores = [
        row["similarity"] for row in rows if row["patient_id"].startswith("twin")
    ]
    assert sum(score >= 15 / 17 for score in near_duplicate_scores) == 30
    assert_similar_pairs_near_optimal(rows, code_sets)


def test_candidate_pairs_scale_linearly_with_set_count(spark):
    rng = random.Random(1)
    code_sets = [(str(n), rng.sample(range(400), 35)) for n in range(16_000)]
    subset_count, full_count = (
        candidate_pairs(
            create_local_df(spark, rows, "set_id string, codes array<int>"), 2, 6
        ).count()
        for rows in (code_sets[:4000], code_sets)
    )
    assert full_count < 5.5 * subset_count


def make_overlapping_sets(spark, count):
    rng = random.Random(1)
    code_sets = {
        tuple(sorted(rng.sample(range(14), rng.randint(2, 7)))) for _ in range(count)
    }
    return create_local_df(
        spark, enumerate(sorted(code_sets)), "set_id long, codes array<int>"
    )


def test_search_materializes_about_one_row_per_set_and_band(spark, monkeypatch):
    scratch_dfs = []

    def record_scratch_table(df):
        scratch_dfs.append(scratch_table(df))
        return scratch_dfs[-1]

    monkeypatch.setattr(similarity, "scratch_table", record_scratch_table)
    sets_df = make_overlapping_sets(spark, 300)
    bands = 4
    assert candidate_pairs(sets_df, bands, 6).count() > sets_df.count()
    assert sum(df.count() for df in scratch_dfs) < 1.5 * bands * sets_df.count()


def test_candidates_are_independent_of_block_and_batch_size(spark, monkeypatch):
    sets_df = make_overlapping_sets(spark, 800)
    monkeypatch.setattr(similarity, "BLOCK_FACTOR", 10**6)
    large_block_pairs = sorted(candidate_pairs(sets_df, 2, 3).collect())
    monkeypatch.setattr(similarity, "BLOCK_FACTOR", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            large_block_pairs
            and sorted(candidate_pairs(sets_df, 2, 3).collect()) == large_block_pairs
        )


def build_community_graph(edges, labels):
    strengths, edge_weights = Counter(), Counter()
    for (a, b), weight in edges.items():
        strengths.update({labels[a]: weight})
        strengths.update({labels[b]: weight})
        edge_weights[min(labels[a], labels[b]), max(labels[a], labels[b])] += weight
    return strengths, edge_weights, strengths.total()


def modularity(edges, labels):
    strengths, edge_weights, total = build_community_graph(edges, labels)
    return sum(
        2 * edge_weights[label, label] / total - (s / total) ** 2
        for label, s in strengths.items()
    )


def detect_communities_greedily(edges):
    labels = {code: code for edge in edges for code in edge}
    while True:
        strengths, edge_weights, total = build_community_graph(edges, labels)
        gains = [
            (weight * total - strengths[a] * strengths[b], a, b)
            for (a, b), weight in edge_weights.items()
            if a != b
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= 0:
            return labels
        labels = {
            code: target if label == source else label for code, label in labels.items()
        }


def assert_community_quality(rows, code_sets):
    pair_counts = Counter(
        pair for codes in code_sets.values() for pair in combinations(sorted(codes), 2)
    )
    edges = {pair: weight for pair, weight in pair_counts.items() if weight >= 3}
    strengths, _, _ = build_community_graph(
        edges, {code: code for edge in edges for code in edge}
    )
    assert sorted((row["code"], row["strength"]) for row in rows) == sorted(
        strengths.items()
    )
    members = defaultdict(list)
    for row in rows:
        members[row["community"]].append(row["code"])
    assert all(name == min(codes) for name, codes in members.items())
    labels = {row["code"]: row["community"] for row in rows}
    assert (
        modularity(edges, labels)
        >= modularity(edges, detect_communities_greedily(edges)) - 0.02
    )


def test_communities(snapshot):
    assert_community_quality(
        snapshot.query("comorbidity_communities"), collect_code_sets(snapshot)
    )


def test_recovers_planted_communities(spark):
    rng = random.Random(1)
    code_sets = {
        str(n): {f"{n % 3}-{k}" for k in rng.sample(range(6), 3)}
        | {f"{rng.randrange(3)}-0"}
        for n in range(300)
    }
    rows = collect_rows(comorbidity_communities(make_conditions_df(spark, code_sets)))
    assert_community_quality(rows, code_sets)
    assert all(row["community"] == f"{row['code'][0]}-0" for row in rows)

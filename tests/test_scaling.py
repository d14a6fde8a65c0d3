"""Test the operators that distribute skewed keys and large lookup tables across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from chartlake.operators import graphs, versions
from chartlake.operators.cooccurrence import generate_tiled_pairs
from chartlake.operators.flatten import resolve_subjects
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.running import (
    RunningAggregate,
    with_rank,
    with_running_aggregates,
)
from chartlake.operators.versions import latest_observations, latest_rows
from chartlake.plans.maintenance import compact
from chartlake.queries.catalog import QUERIES
from chartlake.session import create_local_df
from chartlake.sources.dataset import Dataset
from tests.support import LARGE_SCALE_SETTINGS, make_df, settings, utc


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "conditions", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"]
)
def test_running_aggregates(spark, conditions):
    rng = random.Random(1)
    keys = ["hot"] * 100 + [None] * 60 + [f"cold{n % 50}" for n in range(140)]
    rows = [
        (key, position, rng.choice([None, 1, 5, -9, 40]))
        for position, key in enumerate(keys)
    ]
    rng.shuffle(rows)

    def build_expected_row(key, position, value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        total = sum(preceding) if preceding else None
        extremes = max(preceding, default=None), min(following, default=None)
        return key, position, value, total, *extremes, keys.count(key)

    with settings(spark, conditions):
        result = with_running_aggregates(
            create_local_df(spark, rows, "key string, at int, value int"),
            ["key"],
            ["at"],
            total=RunningAggregate("sum", "value"),
            peak=RunningAggregate("max", "value"),
            least_later=RunningAggregate("min", "value", "after"),
            group_rows=RunningAggregate("sum", lit(1), "all"),
        )
        assert Counter(result.collect()) == Counter(
            build_expected_row(*row) for row in rows
        )


def test_skewed_group_is_ranked_across_partitions(spark):
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        ranked = with_rank(spark.range(10_000), [], ["id"], "place")
        partition_counts = ranked.groupBy(spark_partition_id()).agg(
            expr("count_if(place = id + 1)")
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 3_500


def test_lookup_is_broadcast_only_below_threshold(spark, plan_of):
    facts = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            facts.join(broadcast_if_small(spark.range(9)), "id")
        )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "Broadcast" not in plan_of(
            facts.join(broadcast_if_small(spark.range(9)), "id")
        )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_SCALE_SETTINGS | skew_settings):
        joined = facts.join(
            broadcast_if_small(facts.groupBy("key").count()), "key", "left"
        )
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined)


def test_null_safe_join_matches_null_keys(spark):
    left = create_local_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = create_local_df(spark, [(None, 3)], "key string, y int")
    assert null_safe_join(left, right, ["key"]).collect() == [(None, 1, 3)]


def test_tiles_cover_each_pair_once(spark):
    groups = [
        [],
        [1],
        [1, 2],
        [1, 2],
        list(range(6)),
        list(range(7)),
        list(range(2, 13)),
    ]
    pairs = generate_tiled_pairs(
        create_local_df(spark, zip(groups), "items array<int>"), "items", tile_size=3
    )
    pair_counts = {
        (a, b): n for a, b, n in pairs.groupBy("a", "b").sum("copies").collect()
    }
    assert pair_counts == Counter(
        pair for group in groups for pair in combinations(group, 2)
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = [(n, n + 1) for n in range(50_000)]
    star = [(-1, -n) for n in range(1, 501)]
    labels = graphs.connected_components(
        create_local_df(spark, chain + star, "a int, b int")
    )
    stats = labels.groupBy("component").agg(F.min("node"), F.max("node"), count("*"))
    assert sorted(row[1:] for row in stats.collect()) == [
        (-500, -1, 500),
        (0, 50_000, 50_001),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, open_snapshot, plan_of):
    snapshot_dir = open_snapshot("sf0.001").folder
    plan = plan_of(QUERIES["vitals_pivot"](spark, snapshot_dir), "formatted")
    assert (
        "EqualTo(category,vital-signs)" in plan
        and "GreaterThanOrEqual(effective_date" in plan
    )
    assert "value_string" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "flatten_components",
        "resolve_subjects",
        "resource_field_census",
        "conform_schema",
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, open_snapshot, plan_of, name):
    plan = plan_of(QUERIES[name](spark, open_snapshot("sf0.001").folder))
    retries_without_attachments = plan.count("regexp_replace(content")
    assert plan.count("parseJson") - retries_without_attachments == 1
    assert "Python" not in plan


def test_subjects_are_resolved_without_a_shuffle(spark, open_snapshot, plan_of):
    files = Dataset(spark, open_snapshot("sf0.01").folder)["bundle_files"]
    assert "Exchange" not in plan_of(resolve_subjects(files))


def test_value_columns_are_pruned_for_other_categories(spark, open_snapshot, plan_of):
    trends = QUERIES["measurement_trends"](spark, open_snapshot("sf0.01").folder)
    scans = [
        line
        for line in plan_of(trends, "formatted").splitlines()
        if "ReadSchema" in line
    ]
    assert sorted("value_string" in scan for scan in scans) == [False, True]


def test_latest_observations_handles_category_change_on_reload(spark):
    rng = random.Random(1)
    rows = [
        {"observation_id": str(n % 80), "category": rng.choice(["a", "b", "c", None])}
        | {"value_quantity": rng.random(), "loaded_at": utc(2024, rng.randint(1, 2), 1)}
        for n in range(300)
    ]
    observations = make_df(spark, "observations", rows)
    expected = latest_rows(observations).filter("category = 'b'").collect()
    assert expected and sorted(
        latest_observations(observations, "b").collect()
    ) == sorted(expected)


def test_compaction_report_requires_no_shuffle(spark, warehouse, plan_of):
    rows = [{"patient_id": "a", "city": city} for city in ("X", "Y", "Y", None, None)]
    report = compact(warehouse, {"patients": make_df(spark, "patients", rows)})
    assert report.select("rows_dropped", "version_count").collect() == [(4, 3)]
    assert "Exchange" not in plan_of(report)
    assert "version_count" not in warehouse["patients"].columns


def test_versions_are_counted_in_one_shuffle_unless_keys_are_skewed(
    spark, plan_of, monkeypatch
):
    rng = random.Random(1)
    rows = [
        {
            "observation_id": "hot" if n % 2 else str(n % 120),
            "code": rng.choice(["a", "", None]),
        }
        | {
            "value_quantity": rng.choice([0.0, -0.0, 1.0, None]),
            "run_id": rng.choice("xy"),
        }
        | {"loaded_at": utc(2024, rng.randint(1, 2), 1)}
        for n in range(600)
    ]
    observations = make_df(spark, "observations", rows)
    counts = versions.count_versions(observations)
    expected = sorted(
        latest_rows(observations).join(counts, "observation_id").collect()
    )
    default_df = versions.latest_with_counts(observations)
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 100)
    skew_split_df = versions.latest_with_counts(observations)
    assert (
        plan_of(default_df).count("Exchange")
        == 1
        < plan_of(skew_split_df).count("Exchange")
    )
    assert sorted(default_df.collect()) == sorted(skew_split_df.collect()) == expected


def test_planning_risk_tiers_triggers_no_spark_job(spark, open_snapshot):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    QUERIES["risk_tiers"](spark, open_snapshot("sf0.01").folder)
    assert scheduler.numTotalJobs() == jobs_before

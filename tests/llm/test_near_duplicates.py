"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chartlake.llm.components import label_components
from chartlake.llm.linking import spanning_links
from chartlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    hamming_links,
    find_near_duplicate_groups,
)
from chartlake.llm.queries import near_duplicates
from chartlake.session import create_local_df
from tests.llm.support import make_corpus_df, data_folder, random_text, read_table_rows
from tests.support import LARGE_SCALE_SETTINGS, settings


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def min_component_labels(nodes, links):
    groups = {node: {node} for node in nodes}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def brute_force_dedup(texts, threshold_percent):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap and 100 * overlap >= threshold_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    labels = min_component_labels(
        sets, (pair for pair in combinations(sets, 2) if is_similar(*pair))
    )
    return sorted(
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng.random(), 1)
    return " ".join(words)


def test_near_duplicates_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    assert sorted(near_duplicates(spark, data_folder()).collect()) == brute_force_dedup(
        texts, 85
    )


def test_small_blocks_preserve_clusters_and_chains_near_threshold(spark):
    rng = random.Random(1)
    chain = [random_text("chain", 100)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    cluster = [
        apply_random_edits(random_text("crowd", 120), rng, 1 + n % 3)
        for n in range(150)
    ]
    at_threshold = [
        random_text("edge", 104),
        random_text("edge", 84),
        random_text("edge", 67),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Few  WORDS",
        "few words",
        "words few",
        "É",
        "é",
    ]
    all_texts = chain + cluster + at_threshold + edge_cases + [chain[0]] * 30
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))

    with settings(spark, LARGE_SCALE_SETTINGS):
        result = find_near_duplicate_groups(
            make_corpus_df(spark, texts.items()), SimilarityConfig(block_rows=16)
        )
        assert sorted(result.collect()) == brute_force_dedup(texts, 80)


def test_hamming_links_finds_exactly_the_pairs_within_radius(spark):
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    signatures = []
    for closest_chunk in range(config.chunks + 1):
        # Two mismatches per chunk, but one in closest_chunk: the worst case within the radius.
        # The last iteration has two in every chunk, which is just outside the radius.
        original = rng.integers(2**16, size=(config.chunks, 5)).astype("<u2")
        modified = original.copy()
        for chunk in range(config.chunks):
            modified[chunk, rng.permutation(5)[: 2 - (chunk == closest_chunk)]] ^= 1
        signatures += [original.tobytes(), modified.tobytes()]
    nodes = create_local_df(spark, enumerate(signatures), "node long, signature binary")
    links = {frozenset(link) for link in hamming_links(nodes, config).collect()}
    assert links == {frozenset([2 * n, 2 * n + 1]) for n in range(config.chunks)}


def test_star_cluster_avoids_all_pairs_comparison(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_hub_matcher(block):
        is_hub = block["node"].to_numpy() == 7

        def matches(index, candidates):
            comparisons.add(len(candidates))
            return is_hub[candidates] | is_hub[index]

        return matches

    members = spark.range(3000).selectExpr("1L AS group", "id AS node")
    links = spanning_links(members, make_hub_matcher, lit(1 / 20)).collect()
    assert set(min_component_labels(range(3000), map(reversed, links)).values()) == {0}
    assert comparisons.value < 20 * 3000


def test_labels_components_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    links = [tuple(rng.sample(range(400), 2)) for _ in range(220)]
    labelled = label_components(
        create_local_df(spark, links, "a long, b long"), task_links=50
    ).collect()
    expected = min_component_labels({node for link in links for node in link}, links)
    assert (
        len(labelled) == len(expected)
        and min_component_labels(expected, labelled) == expected
    )
    assert len({component for _, component in labelled}) == len(set(expected.values()))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    long_text = random_text(1, 200_000)
    short_text = random_text(2, 50)
    expected = [
        (1, long_text),
        (3, short_text),
        (3, "same id"),
        (None, "no id"),
        (5, None),
        (6, None),
    ]
    duplicates = [
        (2, f"{long_text} and more"),
        (3, short_text),
        (None, short_text),
        (None, "no id"),
    ]
    documents = make_corpus_df(spark, duplicates + expected)
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert Counter(row[:2] for row in result.collect()) == Counter(expected)


def test_handles_null_and_extreme_ids(spark):
    ids = [None, None, 2**63 - 1, -(2**63), 4, 4]
    result = (
        find_near_duplicate_groups(make_corpus_df(spark, zip(ids, "abcdbb")))
        .drop("n_shingles")
        .collect()
    )
    expected = [(None, None, True), (None, 4, False), *((n, n, True) for n in ids[2:])]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="too low"):
        assert SimilarityConfig(percent=50).radius

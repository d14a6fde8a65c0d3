"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, isnotnull, lit

from chartlake.llm import quality
from chartlake.llm.quality import QualityRule, RuleProfile
from chartlake.llm.queries import quality_verdicts
from tests.llm.support import (
    WORD_PATTERN,
    assert_no_python_udfs,
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import column, collect_rows


def expected_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_quality_verdicts_match_reference_counts_and_labels(spark):
    result = quality_verdicts(spark, data_folder())
    assert_no_python_udfs(result)
    assert "Exchange" not in get_executed_plan(result)
    actual = {row.pop("doc_id"): row for row in collect_rows(result)}
    for row in read_table_rows("documents"):
        counts = expected_counts(row["text"])
        base_failed = (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        is_kept = actual[row["doc_id"]]["kept"] and not base_failed
        assert actual[row["doc_id"]] == counts | {
            "base_failed": base_failed,
            "kept": is_kept,
        }

    labelled = [
        (actual[row["doc_id"]], row["quality"]) for row in read_table_rows("labels")
    ]
    matches = [
        row["kept"] == bool(label) for row, label in labelled if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "\t", "\n", "é😀\r", "#|", "\xa0", "\x0b"]
    texts = [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        "a " * 9,
        f"{random_text(1, 30_000)}\n" * 2,
    ]
    texts += ["".join(rng.choices(fragments[: 4 + n % 7], k=n)) for n in range(100)]
    documents = make_corpus_df(spark, [(None, text) for text in texts])
    result = collect_rows(
        quality.evaluate_quality(documents, report=expected_counts(""))
    )
    for row, text in zip(result, texts, strict=True):
        assert row.items() >= expected_counts(text or "").items()
        assert row["size"] == "extra" and row["kept"] is (row["rejected_by"] is None)
    assert quality.filter_by_quality(make_corpus_df(spark, [])).isEmpty()


def test_drops_each_type_of_low_quality_text(spark):
    # The low-quality examples are synthetic.
    clean_text = random_text(1, 60)
    low_quality_texts = [
        None,
        random_text(2, 19),
        f"{clean_text} {clean_text}",
        clean_text.replace(" ", " | "),
        "\n".join([clean_text, *("a", "b", "b", "a", "a", "a", "b")]),
        clean_text.upper(),
        " ".join(map(str, range(1000, 1060))),
        " ".join(clean_text),
        " ".join(word * 5 for word in clean_text.split()),
    ]
    documents = make_corpus_df(spark, enumerate([clean_text, *low_quality_texts]))
    assert quality.filter_by_quality(documents).collect() == documents.take(1)


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, [name], lit) for name in ("idle", "dear", "shadowed", "cheap")
    ]
    rules.append(QualityRule("prepaid", ["dear"], lit))
    profile = RuleProfile(
        costs={"idle": 5, "dear": 100, "shadowed": 2, "cheap": 1},
        outcomes={
            frozenset(["cheap", "shadowed"]): 10,
            frozenset(["dear"]): 50,
            frozenset(): 40,
        },
    )
    ordered = quality.order_rules(rules, profile)
    assert [rule.name for rule in ordered] == [
        "cheap",
        "dear",
        "prepaid",
        "shadowed",
        "idle",
    ]
    assert quality.order_rules(rules, profile, free=["dear"])[0].name == "dear"


def test_profiling_distinguishes_expensive_and_cheap_rules(spark):
    documents = make_corpus_df(
        spark, [(1, "short"), (2, f"{random_text(1, 20_000)} " * 2)]
    )
    profile = quality.profile_rules(documents, quality.BASE_RULES)
    assert profile.outcomes == {
        frozenset(["few_words"]): 1,
        frozenset(["repeated_words"]): 1,
    }
    assert profile.costs["n_repeat_words"] > profile.costs["n_words"] > 0


def test_rejection_short_circuits_later_metrics(spark, monkeypatch):
    monkeypatch.setitem(
        quality.METRICS, "trap", lambda text: assert_true(text != "short")
    )
    failed_rule = quality.first_failed_rule(
        [quality.BASE_RULES[0], QualityRule("x", ["trap"], isnotnull)], {}
    )
    documents = make_corpus_df(
        spark, [(1, "short"), (2, random_text(1, 20))]
    ).repartition(1)
    assert column(documents.select(failed_rule.alias("rule")), "rule") == [
        "few_words",
        None,
    ]

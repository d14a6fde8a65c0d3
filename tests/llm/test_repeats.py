"""Test that duplicate lines and passages are removed and all other text is preserved."""

import random
from collections import Counter

import pytest

from chartlake.llm.queries import repeated_passages
from chartlake.llm.repeats import RepeatRules, deduplicate_passages, remove_repeats
from tests.llm.support import (
    WORD_PATTERN,
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import collect_rows

EVERY_LINE_RULES = RepeatRules(min_words=1, stride=None)


def assert_spans_match_removed_text(row, original):
    removed_positions = {
        i for span in row["removed_spans"] for i in range(span["start"], span["end"])
    }
    assert row["text"] == "".join(
        char for i, char in enumerate(original) if i not in removed_positions
    )
    assert row["removed_chars"] == len(removed_positions)


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    pool = [
        "one é",
        " One\té",
        "two",
        "😀 three",
        "",
        " ",
        "four\r",
        "five six",
        "six five",
    ]
    texts = [
        "\n".join(rng.choices([*pool, f"own {n}"], k=rng.randrange(6)))
        for n in range(60)
    ]
    result = collect_rows(
        remove_repeats(
            make_corpus_df(spark, enumerate(texts)).repartition(3), EVERY_LINE_RULES
        )
    )

    seen = set()
    for row, text in zip(
        sorted(result, key=lambda row: row["doc_id"]), texts, strict=True
    ):
        lines = [tuple(line.lower().split()) for line in text.split("\n")]
        unseen_lines = [
            line for line in dict.fromkeys(lines) if line and line not in seen
        ]
        seen.update(unseen_lines)
        remaining_lines = [
            tuple(line.lower().split()) for line in row["text"].split("\n")
        ]
        assert list(filter(None, remaining_lines)) == unseen_lines
        assert_spans_match_removed_text(row, text)


def test_paragraph_matching_ignores_line_wrapping(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "x\n\na\nb c\n\nd\ny")]
    result = remove_repeats(
        make_corpus_df(spark, rows), RepeatRules("paragraph", 1, None)
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "x\n\nd\ny"),
    ]


def test_removes_inline_passages_and_keeps_short_phrases(spark):
    passage = random_text("bare", 50)
    sentence = random_text("sentence", 55).capitalize() + "."
    contexts = {
        n: (random_text(n, 20 + n), random_text(-n - 0.5, 30)) for n in range(40)
    }
    texts = {
        n: f"{a} {(passage, sentence)[n % 2]} {b}\nShare this"
        for n, (a, b) in contexts.items()
    }
    for row in collect_rows(
        remove_repeats(make_corpus_df(spark, texts.items()).repartition(4))
    ):
        doc_id = row["doc_id"]
        prefix, suffix = contexts[doc_id]
        assert_spans_match_removed_text(row, texts[doc_id])
        if doc_id < 2:
            assert row["text"] == texts[doc_id]
        elif doc_id % 2:
            assert row["text"] == f"{prefix} {suffix}\nShare this"
        else:
            assert row["text"].startswith(prefix) and row["text"].endswith(
                f"{suffix}\nShare this"
            )
            assert len(texts[doc_id].split()) - len(row["text"].split()) >= 36


@pytest.mark.parametrize("rules", [RepeatRules(), RepeatRules(stride=50)])
def test_fully_removes_every_repeated_window(spark, rules):
    rng = random.Random(1)
    source_words = random_text("source", 1500).split()
    texts = []
    for n in range(150):
        start = rng.randrange(1400)
        size = rng.choice([25, 35, 36, 37, 42, 49, 60, 100])
        passage = " ".join(source_words[start : start + size])
        contexts = [
            random_text(f"{n} {part}", rng.randrange(1, 20))
            for part in range(2 + (n % 5 == 0))
        ]
        texts.append(f" {passage} ".join(contexts))
    result = collect_rows(
        remove_repeats(make_corpus_df(spark, enumerate(texts)).repartition(5), rules)
    )

    seen = set()
    for row, text in zip(
        sorted(result, key=lambda row: row["doc_id"]), texts, strict=True
    ):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - 35):
            window = tuple(words[start : start + 36])
            if window in seen:
                removed_positions.update(range(start, start + 36))
            seen.add(window)
        assert row["text"].split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert_spans_match_removed_text(row, text)


def test_removes_duplicate_lines_shorter_than_window(spark):
    header = random_text("header", 3)
    footer = random_text("footer", 9)
    phrase = random_text("phrase", 9)
    bodies = [
        f"{random_text(n, 8)} {phrase}\nYes.\n{random_text(-n - 0.5, 8)}"
        for n in range(20)
    ]
    texts = [f"{header}\n{body}\n{footer}" for body in bodies]
    texts += [
        f"{random_text(name, 8)}\n{random_text('rare', 5)}"
        for name in ("earlier", "later")
    ]
    result = collect_rows(
        remove_repeats(make_corpus_df(spark, enumerate(texts)).repartition(3))
    )

    result.sort(key=lambda row: row["doc_id"])
    assert [row["text"] for row in result] == [
        texts[0],
        *bodies[1:],
        texts[-2],
        random_text("later", 8),
    ]
    for row, text in zip(result, texts, strict=True):
        assert_spans_match_removed_text(row, text)


def test_handles_edge_case_rows(spark):
    shared_text = random_text(1, 60)
    long_text = random_text(2, 400_000)
    rows = [
        (None, shared_text),
        (7, shared_text),
        (7, shared_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (8, long_text),
    ]
    result = collect_rows(
        remove_repeats(make_corpus_df(spark, [*rows, (9, f"new\n{long_text}")]))
    )
    expected = [(None, ""), *rows[1:], (9, "new")]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert {row["rank"] for row in result} == {"extra"}
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()


def test_deduplicates_null_id_texts_without_collect_list(spark):
    lines = "\n".join(random_text(n, 3) for n in range(40))
    result = remove_repeats(
        make_corpus_df(spark, [(1, lines)] + [(None, lines)] * 6000)
    )
    assert "collect_list" not in get_executed_plan(result)
    assert set(result.groupBy("doc_id", "text").count().collect()) == {
        (1, lines, 1),
        (None, "", 6000),
    }


def test_drops_fully_duplicated_documents_in_single_pass(spark):
    unchanged_rows = [(1, "a"), (3, ""), (4, None)]
    documents = make_corpus_df(spark, [*unchanged_rows, (2, " A\n"), (5, "a\nb")])
    result = deduplicate_passages(documents, EVERY_LINE_RULES)
    assert (
        result.columns == documents.columns
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert sorted(row[:2] for row in result.collect()) == [*unchanged_rows, (5, "b")]


def test_deduplicates_long_passages_and_removes_only_repeats(spark):
    def get_ngrams(text, width):
        words = WORD_PATTERN.findall(text.lower())
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    result = collect_rows(repeated_passages(spark, data_folder()))
    doc_frequencies = Counter(
        ngram for row in result for ngram in set(get_ngrams(row["text"], 50))
    )
    assert len(result) == len(texts) and max(doc_frequencies.values()) == 1

    unit_counts = Counter()
    for row in sorted(result, key=lambda row: row["doc_id"]):
        original = texts[row["doc_id"]]
        assert_spans_match_removed_text(row, original)
        units = get_ngrams(original, 36) + original.split("\n")
        unit_counts.update(units)
        assert not row["removed_spans"] or any(unit_counts[unit] > 1 for unit in units)

"""Quality rules, evaluated as a short-circuit cascade of built-in Spark functions.

Each rule's cost and rejection rate are profiled on a sample. The rules then run in descending order
of rejections per unit cost, and a rejected document skips the remaining rules. The order affects
only the runtime and which rule is reported, never whether a document passes.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chartlake.llm.expressions import let, or_empty

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 8


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces so the text can be split without a regex."""
    return regexp_replace(text, r"[\x09-\x0D]", " ")


def _split_words(text: Column) -> Column:
    return array_remove(split(_normalize_whitespace(text), " "), "")


def _make_char_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: length(text) - length(regexp_replace(text, f"{pattern}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: size(items) - size(array_distinct(items)))


def _window_hashes(ngrams: Column, width: int = 1) -> Column:
    """Hash every sliding window by recursively doubling `ngrams`, which each cover `width` words."""
    if width == _WINDOW_WORDS:
        return ngrams
    step = min(width, _WINDOW_WORDS - width)
    halves = (F.slice(ngrams, start, size(ngrams) - step) for start in (1, 1 + step))
    combined = zip_with(*halves, lambda left, right: xxhash64(left, right))
    return let(combined, lambda hashes: _window_hashes(hashes, width + step))


def _repeated_window_coverage(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        window_text = concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
        return struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                *(get(windows, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    all_windows = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), build_window)
    return let(let(sort_array(all_windows), find_duplicate_starts), count_covered_words)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows, skipping the sort if all window hashes are unique."""
    may_repeat = (size(words) > _WINDOW_WORDS) & (
        _count_duplicates(_window_hashes(words)) > 0
    )
    return when(may_repeat, _repeated_window_coverage(words)).otherwise(0)


# Text metrics available to the rules. Words are separated by ASCII whitespace and lines by line
# feeds. Blank lines are not counted.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(_split_words(text)),
    "word_chars": lambda text: length(replace(_normalize_whitespace(text), lit(" "))),
    "n_symbols": _make_char_counter("[#*$%&|<>]"),
    "n_letters": _make_char_counter(r"[\p{L}\p{M}]"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text: let(_split_words(text), _count_repeated_words),
}


class QualityRule(NamedTuple):
    """A document rejection rule. `rejects` takes the `METRICS` named in `measures`, in order."""

    name: str
    measures: Sequence[str]
    rejects: Callable[..., Column]

    def verdict(self, metrics: Mapping[str, Column]) -> Column:
        return self.rejects(*(metrics[name] for name in self.measures))


def reject_ratio_above(
    name: str, numerator: str, denominator: str, percent: int
) -> QualityRule:
    return QualityRule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count > percent * total,
    )


def reject_ratio_below(
    name: str, numerator: str, denominator: str, percent: int
) -> QualityRule:
    return QualityRule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count < percent * total,
    )


BASE_RULES = (
    QualityRule("few_words", ("n_words",), lambda words: words < 20),
    reject_ratio_above("repeated_words", "n_repeat_words", "n_words", 30),
)
DEFAULT_RULES = (
    *BASE_RULES,
    reject_ratio_above("symbols", "n_symbols", "n_words", 10),
    reject_ratio_above("repeated_lines", "n_dup_lines", "n_lines", 50),
    reject_ratio_above("shouting", "n_capitals", "word_chars", 40),
    reject_ratio_below("few_letters", "n_letters", "word_chars", 50),
    reject_ratio_below("short_words", "word_chars", "n_words", 200),
    reject_ratio_above("long_words", "word_chars", "n_words", 2000),
)


class RuleProfile(NamedTuple):
    """Sample statistics: nanoseconds spent per metric, and row counts per set of failed rules."""

    costs: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]


def _compute_metric(name: str) -> Column:
    return METRICS[name](or_empty("text")).cast("long")


def profile_rules(
    documents: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> RuleProfile:
    """Profile every rule on about `sample_rows` rows from the whole table, timed on the executors."""

    def time_metric(name: str) -> Column:
        clock_sql = "CAST(java_method('java.lang.System', 'nanoTime') AS long)"

        # Inside a lambda, Spark cannot hoist common subexpressions out of the timed section.
        def compute_with_timing(text: Column) -> Column:
            value = METRICS[name](text).cast("long").alias("value")
            return struct(
                expr(clock_sql).alias("began"), value, expr(clock_sql).alias("ended")
            )

        return let(or_empty("text"), compute_with_timing).alias(name)

    metric_names = list(dict.fromkeys(name for rule in rules for name in rule.measures))
    metrics = {name: col(name)["value"] for name in metric_names}
    failed_rules = array(*(when(rule.verdict(metrics), rule.name) for rule in rules))
    elapsed = (
        expr(f"sum({name}.ended - {name}.began) AS {name}") for name in metric_names
    )
    totals = (
        documents.select("text")
        .sample(sample_rows / max(documents.count(), sample_rows), seed=0)
        .select(*map(time_metric, metric_names))
        .groupBy(array_compact(failed_rules).alias("objections"))
        .agg(F.count("*").alias("rows"), *elapsed)
        .collect()
    )
    return RuleProfile(
        costs={name: sum(row[name] for row in totals) for name in metric_names},
        outcomes={frozenset(row.objections): row.rows for row in totals},
    )


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile, free: Collection[str] = ()
) -> list[QualityRule]:
    """Greedily order rules by the number of remaining sample rows they reject per unit cost.

    A rule's cost excludes precomputed metrics (`free`) and metrics computed for an earlier rule.
    """
    pending, outcomes, computed, ordered = (
        list(rules),
        dict(profile.outcomes),
        set(free),
        [],
    )

    def score_rule(rule: QualityRule) -> tuple[float, int]:
        cost = 1 + sum(
            profile.costs[name] for name in rule.measures if name not in computed
        )
        return (
            sum(count for failed, count in outcomes.items() if rule.name in failed)
            / cost,
            -cost,
        )

    while pending:
        ordered.append(best := max(pending, key=score_rule))
        pending.remove(best)
        computed.update(best.measures)
        outcomes = {
            failed: count
            for failed, count in outcomes.items()
            if best.name not in failed
        }
    return ordered


def first_failed_rule(
    rules: Sequence[QualityRule], computed: Mapping[str, Column]
) -> Column:
    """Return the name of the first rule that rejects `text`, or null if all rules pass.

    A metric missing from `computed` is evaluated once, when the first rule that needs it is reached.
    """
    if not rules:
        return lit(None).cast("string")
    rule, *remaining = rules
    if name := next((name for name in rule.measures if name not in computed), None):
        return let(
            _compute_metric(name),
            lambda value: first_failed_rule(rules, {**computed, name: value}),
        )
    return when(rule.verdict(computed), rule.name).otherwise(
        first_failed_rule(remaining, computed)
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Collection[str] = (),
) -> DataFrame:
    """Add `rejected_by`, `kept`, and the metrics listed in `report`, which the rules reuse.

    Null text is treated as empty, so it fails the minimum word count. Long texts are not truncated.
    Every row is preserved and evaluated independently, without a shuffle. Empty input produces
    empty output.
    """
    ordered = order_rules(rules, profile_rules(documents, rules), free=report)
    return (
        documents.withColumns({name: _compute_metric(name) for name in report})
        .withColumn(
            "rejected_by",
            first_failed_rule(ordered, {name: col(name) for name in report}),
        )
        .withColumn("kept", col("rejected_by").isNull())
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `evaluate_quality` would mark as `kept`, unchanged."""
    ordered = order_rules(rules, profile_rules(documents, rules))
    return documents.filter(first_failed_rule(ordered, {}).isNull())

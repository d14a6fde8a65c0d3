"""License detection by Dice coefficient over word bigrams, using built-in Spark functions."""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    col,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chartlake.llm.expressions import let, or_empty
from chartlake.llm.license_templates import TEMPLATES
from chartlake.session import create_local_df

_COPYRIGHT_NOTICE_PATTERN = r"(?:copyright|\(c\)|©)[ (c)©]{1,8}[0-9]{4}[^\n]{0,80}?(?=all rights reserved|[.!?]\s|\n|$)"
# Sentence, line and paragraph delimiters. A line with only comment markers counts as blank.
_PASSAGE_DELIMITERS = (r"(?<=[.!?])\s+|\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n")
_UNMATCHED_LINE_MARKER = "\x00"
# Templates are embedded in the query plan, which is sent to every task.
MAX_TEMPLATE_BYTES = 1 << 20


def read_templates(spark: SparkSession, template_dir: str) -> list[tuple[str, str]]:
    """Read a directory of `<license>.txt` templates, limited to `MAX_TEMPLATE_BYTES` in total."""
    files_df = spark.read.text(template_dir, wholetext=True, pathGlobFilter="*.txt")
    if (
        files_df.agg(F.sum(octet_length("value"))).first()[0] or 0
    ) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates in {template_dir} exceed {MAX_TEMPLATE_BYTES} bytes."
        )
    rows = files_df.select("_metadata.file_name", "value").collect()
    return sorted(
        (unquote(file_name).removesuffix(".txt"), text) for file_name, text in rows
    )


def _normalize_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, normalizing spelling and removing copyright notices."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    normalized = regexp_replace(normalized, _COPYRIGHT_NOTICE_PATTERN, " ")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        left_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
        return transform(
            left_words, lambda word, i: concat(word, lit(" "), words[i + 1])
        )

    return let(_normalize_words(text), build_bigrams)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Return each template's license and distinct bigrams, normalized the same way as documents."""
    bigrams = array_distinct(_bigrams(col("wording")))
    templates_df = create_local_df(spark, templates, "license string, wording string")
    is_multiline = col("wording").rlike(r"\n\s*\S")
    rows = templates_df.select(
        "license", bigrams.alias("set"), is_multiline.alias("wrapped")
    ).collect()
    if not rows or not all(row["set"] for row in rows):
        raise ValueError("There must be templates, each of at least two words.")
    return [row.asDict() for row in rows]


def _meets_dice_threshold(
    overlap: Column, size: Column, template: Column, min_percent: int
) -> Column:
    """Check whether `size` bigrams, `overlap` of them in the template, meet the Dice threshold."""
    return 200 * overlap.cast("long") >= min_percent * (
        size.cast("long") + F.size(template["set"])
    )


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(array_intersect(bigrams, template["set"]))


def _find_candidate_templates(
    text: Column, template_bigrams: list[dict], min_percent: int
) -> Column:
    """Return the templates that share enough bigrams with the text for a passage to match."""
    schema = "array<struct<license: string, set: array<string>, wrapped: boolean>>"
    templates = from_json(lit(json.dumps(template_bigrams)), schema)
    vocabulary = sorted(
        {bigram for template in template_bigrams for bigram in template["set"]}
    )

    def filter_templates(bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            def has_enough_overlap(overlap: Column) -> Column:
                return _meets_dice_threshold(overlap, overlap, template, min_percent)

            return has_enough_overlap(F.size(bigrams)) & let(
                _count_shared_bigrams(bigrams, template), has_enough_overlap
            )

        return F.filter(templates, is_candidate)

    in_vocab_bigrams = F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    return let(array_distinct(in_vocab_bigrams), filter_templates)


def _find_matching_line_runs(text: Column, template: Column) -> Column:
    """Return runs of consecutive lines that each have at least half their bigrams in the template.

    A run may span multiple paragraphs.
    """

    def mask_unmatched_line(line: Column) -> Column:
        def matches_template(bigrams: Column) -> Column:
            return 2 * _count_shared_bigrams(bigrams, template) >= F.size(bigrams)

        return when(
            let(array_distinct(_bigrams(line)), matches_template), line
        ).otherwise(_UNMATCHED_LINE_MARKER)

    masked_text = array_join(transform(split(text, "\n"), mask_unmatched_line), "\n")
    return split(masked_text, rf"\n?{_UNMATCHED_LINE_MARKER}\n?")


def _find_best_match(passage: Column, templates: Column, min_percent: int) -> Column:
    """Return the `dice` and `license` of the best template, or null if none meets the threshold."""

    def select_best_template(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def within_size_bounds(template: Column) -> Column:
            return _meets_dice_threshold(
                least(size, F.size(template["set"])), size, template, min_percent
            )

        def score_template(template: Column) -> Column:
            overlap = _count_shared_bigrams(bigrams, template)
            dice = 2 * overlap / (size + F.size(template["set"]))
            match = struct(dice.alias("dice"), template["license"].alias("license"))
            return when(
                _meets_dice_threshold(overlap, size, template, min_percent), match
            )

        return array_max(
            transform(F.filter(templates, within_size_bounds), score_template)
        )

    return let(array_distinct(_bigrams(passage)), select_best_template)


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Add the `matches` for each `text`, best first, and the top match's `license` and `dice`.

    Templates are (license, text) pairs. They are compared with every sentence, line and paragraph,
    and with the full text. Runs of lines that resemble a multiline template are also compared, to
    detect a full license embedded in other text. A match requires a Dice coefficient of at least
    `min_percent` and includes the passage's zero-based `start` and `length` in characters. An
    intersection is never larger than the smaller set, so templates are pruned by size before
    intersecting, first per text and then per passage. No shuffle or join is needed.

    Texts with no match, including null and empty ones, get empty `matches` and a null `license` and
    `dice`. Long texts are not truncated. A repeated passage is reported at its first occurrence,
    and ties go to the last license by name. All rows are kept, and empty input gives empty output.
    """
    template_bigrams = _build_template_bigrams(documents_df.sparkSession, templates)
    text = or_empty("text")

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            def add_span(match: Column) -> Column:
                start = position(passage, text) - 1
                length = F.length(passage)
                return match.withField("start", start).withField("length", length)

            return let(_find_best_match(passage, candidates, min_percent), add_span)

        multiline_templates = F.filter(candidates, lambda template: template["wrapped"])
        passages = concat(
            *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS),
            flatten(
                transform(
                    multiline_templates,
                    lambda template: _find_matching_line_runs(text, template),
                )
            ),
            array(text),
        )
        passages_to_score = when(F.size(candidates) > 0, passages).otherwise(array())
        return array_compact(
            transform(array_distinct(passages_to_score), match_passage)
        )

    matches = let(
        _find_candidate_templates(text, template_bigrams, min_percent), find_matches
    )
    best_match = get("matches", 0)
    return documents_df.withColumn(
        "matches", sort_array(matches, asc=False)
    ).withColumns({"license": best_match["license"], "dice": best_match["dice"]})

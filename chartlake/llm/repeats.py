"""Passage deduplication by hashing lines or paragraphs.

Every unit is normalised and hashed, the digests are grouped across the corpus, and all but the
earliest occurrence are removed. A passage pasted into the middle of a line matches no whole line,
so sliding word windows are also treated as units. Most windows are unique, and a first pass over a
few short minimizers prunes them. Identical windows share a minimizer, so no duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    length,
    rank,
    struct,
    when,
)

from chartlake.llm.arrays import (
    GOLDEN_RATIO,
    hash_sequences,
    concat_ranges,
    mix64,
    iter_slices_by_size,
)
from chartlake.llm.expressions import document_rank
from chartlake.llm.words import TokenizedTexts, hash_windows, split_words

_SEPARATOR_NEWLINE_COUNTS = {"line": 1, "paragraph": 2}
_DOCUMENT_KEY = ["rank", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "digest long, rank long, text_hash int, span long, repeated boolean"
)
_REMOVAL_SCHEMA = "text string, removed_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class RepeatRules:
    """Configuration for detecting duplicate passages.

    Every window of `min_words` words is a unit, so any duplicate passage at least that long is
    removed in full. Minimizers are at most `stride` words apart, which affects only performance.
    If `stride` is None, only lines or paragraphs are removed.

    A duplicate line or paragraph is removed if it has at least `min_unit_words` words, alone or
    combined with adjacent duplicates. Shorter ones match by chance in unrelated texts. If
    `min_words` is lower, it is used as this threshold instead.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 36
    stride: int | None = 15
    min_unit_words: int = 3


def remove_repeats(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `removed_spans` and `removed_chars`.

    Units are compared by 64-bit digests of their words, ignoring whitespace and ASCII case. The
    first occurrence in the document with the lowest `doc_id` is kept. Spans are zero-based,
    half-open [`start`, `end`) character ranges in the original text.

    Every row is preserved, even if its text becomes empty. Null and blank texts are unchanged, and
    long texts are not truncated. Null IDs rank last, and ties are broken by text hash. Rows with
    the same ID and text count as one document and get the same result. Empty input produces empty
    output.

    Pass a materialized table: it is read more than once, and retried tasks must see the same batches.
    """
    removed_chars = expr(
        "aggregate(cut.removed_spans, 0L, (n, s) -> n + s.end - s.start)"
    )
    result = (
        col("row")
        .withField("text", coalesce("cut.text", "row.text"))
        .withField("removed_spans", col("cut.removed_spans"))
        .withField("removed_chars", removed_chars)
    )
    return _with_removals(documents, rules).select(result.alias("row")).select("row.*")


def deduplicate_passages(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Like `remove_repeats`, but add no columns and drop documents whose text is entirely removed.

    If an `n_chars` column is present, it is updated where the text changes.
    """
    result = col("row").withField("text", coalesce("cut.text", "row.text"))
    if "n_chars" in documents.columns:
        result = result.withField(
            "n_chars", coalesce(length("cut.text"), "row.n_chars")
        )
    # Avoid a filter here: predicate pushdown would make the removal UDF run twice.
    remaining = when(col("cut.text").rlike(r"\A\s*\z"), None).otherwise(array(result))
    return _with_removals(documents, rules).select(inline(remaining))


def _with_removals(documents: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return each input `row` with its removal result `cut`, whose text is null if unchanged."""
    keys = [document_rank("doc_id").alias("rank"), F.hash("text").alias("text_hash")]
    keyed_rows = documents.select(struct("*").alias("row"), *keys)
    if rules.stride:
        candidates = _find_candidate_spans(documents.select(*keys, "text"), rules)
        # Keep whole rows so both joins reuse one shuffle. Sort so that batches are deterministic.
        hash_input = keyed_rows.join(
            candidates, _DOCUMENT_KEY, "left"
        ).sortWithinPartitions(*_DOCUMENT_KEY)
    else:
        hash_input = documents.select(struct("text").alias("row"), *keys)

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text")
            for chunk in iter_slices_by_size(texts):
                yield _unit_occurrences(batch[chunk], split_words(texts[chunk]), rules)

    occurrence_rank = rank().over(Window.partitionBy("digest").orderBy(*_DOCUMENT_KEY))
    duplicates = _find_repeated_spans(
        hash_input.mapInArrow(hash_units, _OCCURRENCE_SCHEMA), occurrence_rank > 1
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, units: pa.Array) -> pa.Array:
        return _remove_spans_batch(
            texts, units, min(rules.min_unit_words, rules.min_words)
        )

    # Pass null for texts without duplicates to avoid serializing them to Python.
    removal = remove_spans_udf(when(col("units").isNotNull(), col("row.text")), "units")
    return keyed_rows.join(duplicates, _DOCUMENT_KEY, "left").select(
        "row", removal.alias("cut")
    )


def _find_candidate_spans(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Find the spans of each text whose windows have a minimizer that occurs more than once."""

    def hash_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_size(batch["text"]):
                yield _minimizer_occurrences(batch[chunk], rules)

    frequency = count("*").over(Window.partitionBy("digest"))
    return _find_repeated_spans(
        texts.mapInArrow(hash_minimizers, _OCCURRENCE_SCHEMA), frequency > 1
    )


def _find_repeated_spans(
    occurrences: DataFrame, repeated_in_corpus: Column
) -> DataFrame:
    """Collect the `units` of each text that are repeated within their batch or across the corpus."""
    return (
        occurrences.withColumn("in_corpus", repeated_in_corpus)
        .where("repeated OR in_corpus")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("span").alias("units"))
    )


def _hash_text_units(
    words: TokenizedTexts, unit: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest and the start and stop word indices of each non-blank line or paragraph."""
    next_words = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    breaks = np.flatnonzero(np.bincount(next_words) >= _SEPARATOR_NEWLINE_COUNTS[unit])
    boundaries = np.union1d(breaks, words.bounds)
    return (
        hash_sequences(words.hashes, np.diff(boundaries)),
        boundaries[:-1],
        boundaries[1:],
    )


def _compute_minimizers(
    words: TokenizedTexts, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's digest and the start and stop word indices of the windows sharing it.

    A window contains `stride` shorter n-grams, and its minimizer is the one with the lowest digest.
    This depends only on the window's contents, so it is the same wherever the window occurs.
    """
    stride = min(stride, width)
    digests = hash_windows(words.hashes, width - stride + 1)
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - width + 1, 0)
    )
    if not len(starts):
        return digests[:0], starts, starts
    minimizer_positions = (
        starts + sliding_window_view(digests, stride).argmin(axis=1)[starts]
    )
    changed = minimizer_positions[1:] != minimizer_positions[:-1]
    is_run_start = np.append(True, changed)
    is_run_end = np.append(changed, True)
    return (
        digests[minimizer_positions[is_run_start]],
        starts[is_run_start],
        starts[is_run_end] + width,
    )


def _hash_span_windows(
    words: TokenizedTexts, width: int, spans: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the digest and the start and stop word indices of every window in each text's `spans`."""
    starts, stops = _unpack_spans(spans.flatten())
    counts = spans.value_lengths().fill_null(0).to_numpy()
    starts = concat_ranges(
        starts + np.repeat(words.bounds[:-1], counts), stops - starts - width + 1
    )
    return hash_windows(words.hashes, width)[starts], starts, starts + width


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack start and stop word indices. The low 32 bits hold the length, which compresses well."""
    starts, lengths = np.divmod(spans.to_numpy(), 1 << 32)
    return starts, starts + lengths


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    codes, unique_keys = pd.factorize(keys)
    minimums = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(minimums, codes, values)
    return minimums[codes]


def _minimizer_occurrences(batch: pa.RecordBatch, rules: RepeatRules) -> pa.RecordBatch:
    """Return a batch's minimizers, flagging all in-batch duplicates as `repeated`, including the first."""
    words = split_words(batch["text"])
    digests, starts, stops = _compute_minimizers(words, rules.min_words, rules.stride)
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    superseded, repeated = (
        pd.Index(digests).duplicated(keep) for keep in ("first", False)
    )
    starts = starts - words.bounds[row_idx]
    stops = stops - words.bounds[row_idx]
    return _build_occurrence_batch(
        batch.select(_DOCUMENT_KEY).take(row_idx),
        digests,
        starts,
        stops,
        superseded,
        repeated,
    )


def _unit_occurrences(
    batch: pa.RecordBatch, words: TokenizedTexts, rules: RepeatRules
) -> pa.RecordBatch:
    """Return a batch's units, flagging those with an earlier in-batch occurrence as `repeated`."""
    unit_arrays = [_hash_text_units(words, rules.unit)]
    if rules.stride:
        unit_arrays.append(_hash_span_windows(words, rules.min_words, batch["units"]))
    digests, starts, stops = map(np.concatenate, zip(*unit_arrays, strict=True))
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    ranks = batch["rank"].to_numpy()[row_idx]

    per_text_keys = digests + mix64(row_idx.view(np.uint64))
    superseded = (ranks > _min_per_key(digests, ranks)) | (
        starts >= _min_per_key(per_text_keys, stops)
    )
    starts = starts - words.bounds[row_idx]
    stops = stops - words.bounds[row_idx]
    return _build_occurrence_batch(
        batch.select(_DOCUMENT_KEY).take(row_idx),
        digests,
        starts,
        stops,
        superseded,
        superseded,
    )


def _build_occurrence_batch(
    keys: pa.RecordBatch,
    digests: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    superseded: np.ndarray,
    repeated: np.ndarray,
) -> pa.RecordBatch:
    """Build occurrences for grouping, salting the digests of those `superseded` within the batch.

    This limits skew: however common a line is, its group gets only one document per batch.
    """
    ranks = keys["rank"].to_numpy()
    salt = mix64(ranks.view(np.uint64) * GOLDEN_RATIO + stops.view(np.uint64))
    return pa.record_batch(
        {
            "digest": np.where(superseded, digests + salt, digests).view(np.int64),
            "rank": ranks,
            "text_hash": keys["text_hash"],
            "span": starts << 32 | (stops - starts),
            "repeated": repeated,
        }
    )


def _merge_and_filter_ranges(
    starts: np.ndarray, stops: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping word ranges, and keep those with at least `min_words` words."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    merged = zip(
        starts[np.append(True, has_gap)], stops[np.append(has_gap, True)], strict=True
    )
    return [(start, end) for start, end in merged if end - start >= min_words]


def _remove_spans(
    words: TokenizedTexts, word_ranges: list[tuple[int, int]]
) -> tuple[str, list[dict]]:
    """Remove word ranges from one text, each with the whitespace on the side with fewer line feeds."""
    data = words.data.tobytes()
    gap_starts = np.append(0, words.ends)
    gap_ends = np.append(words.starts, len(data))
    kept_segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start_word, stop_word in word_ranges:
        newlines_before, newlines_after = (
            data.count(b"\n", gap_starts[i], gap_ends[i])
            for i in (start_word, stop_word)
        )
        strip_leading = start_word > 0 and (
            stop_word == len(words.starts) or newlines_before < newlines_after
        )
        start, end = (gap_starts if strip_leading else gap_ends)[
            [start_word, stop_word]
        ]
        kept_segments.append(data[byte_offset:start].decode())
        char_offset += len(kept_segments[-1])
        spans.append(
            {"start": char_offset, "end": char_offset + len(data[start:end].decode())}
        )
        byte_offset, char_offset = end, spans[-1]["end"]
    return "".join(kept_segments) + data[byte_offset:].decode(), spans


def _remove_spans_batch(texts: pa.Array, units: pa.Array, min_words: int) -> pa.Array:
    """Return each row's cleaned text (null if unchanged) and its removed spans."""
    offsets = units.offsets.to_numpy()
    starts, stops = _unpack_spans(units.values)
    cleaned = [None] * len(texts)
    spans = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        if word_ranges := _merge_and_filter_ranges(
            starts[row_slice], stops[row_slice], min_words
        ):
            cleaned[row], spans[row] = _remove_spans(
                split_words(texts[row : row + 1]), word_ranges
            )
    fields = [pa.array(cleaned, pa.string()), pa.array(spans, _SPANS_TYPE)]
    return pa.StructArray.from_arrays(fields, ["text", "removed_spans"])

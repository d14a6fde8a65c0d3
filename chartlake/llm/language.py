"""Language identification with a byte-level CNN trained on labeled texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from chartlake.llm.byte_cnn import WINDOW_BYTES, ByteCnn
from chartlake.llm.expressions import hash_fraction

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_EXCERPTS_PER_TEXT = 4


def has_letter(text_col: str = "text") -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def train_language_model(
    labeled_df: DataFrame, sample_texts: int = 12_000, steps: int = 600
) -> ByteCnn:
    """Train a model to predict `lang` from `text`, on excerpts of at most `sample_texts` texts.

    Texts are sampled by hash, balanced across languages and deduplicated. Excerpts can start at any
    offset, and take about half a kilobyte per text. Rows with a null language or no letters are
    excluded; if none remain, the model has no labels.
    """
    labeled_df = labeled_df.filter(col("lang").isNotNull() & has_letter()).select(
        "lang", "text"
    )
    counts_df = labeled_df.groupBy("lang").agg(approx_count_distinct(xxhash64("text")))
    counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")
    model = ByteCnn(sorted(counts))
    if not counts:
        return model

    count_by_lang = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    sample_rank = hash_fraction("text", "lang") * count_by_lang[col("lang")]
    start_sql = f"1 + pmod(xxhash64(text, i), greatest(octet_length(text) - {WINDOW_BYTES - 1}, 1))"
    excerpts_sql = f"""transform(sequence(1, {_EXCERPTS_PER_TEXT}),
                             i -> substring(CAST(text AS binary), {start_sql}, {WINDOW_BYTES}))"""
    sample = (
        labeled_df.filter(sample_rank < sample_texts / len(counts))
        .select(
            sample_rank.alias("place"), "lang", expr(excerpts_sql).alias("excerpts")
        )
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_texts)
        .collect()
    )
    targets = np.repeat(
        [model.labels.index(row.lang) for row in sample], _EXCERPTS_PER_TEXT
    )
    model.fit(
        pa.array([bytes(excerpt) for row in sample for excerpt in row.excerpts]),
        targets,
        steps,
    )
    return model


def _predict_language(model: ByteCnn) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = (
            model.probabilities(texts) if model.labels else np.zeros((len(texts), 0))
        )
        # Prepend a zero column so that argmax picks `UNDETERMINED` when no label scores above 0.
        probs = np.column_stack([np.zeros(len(texts)), probs])
        languages = pa.array([UNDETERMINED, *model.labels]).take(probs.argmax(axis=1))
        scores = pa.array(np.minimum(probs.max(axis=1), 1))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return predict_batch(when(has_letter(), col("text")))


def identify_languages(documents_df: DataFrame, model: ByteCnn) -> DataFrame:
    """Add the predicted language `lang_pred` and `score`, its mean probability over all of `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no labels. Ties go to the first language by name. All rows are kept, with no shuffle.
    """
    prediction = _predict_language(model)
    return documents_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents_df: DataFrame, model: ByteCnn, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least `min_score`.

    If the model has no labels, the score filter is skipped and only the letter filter applies.
    """
    with_letters_df = documents_df.filter(has_letter())
    return (
        with_letters_df.filter(_predict_language(model)["score"] >= min_score)
        if model.labels
        else with_letters_df
    )

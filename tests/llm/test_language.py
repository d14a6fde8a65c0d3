"""Test the byte-level CNN language classifier: gradients, held-out accuracy and label leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.llm.byte_cnn import WINDOW_BYTES, ByteCnn
from chartlake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from chartlake.llm.queries import predicted_languages
from chartlake.session import create_local_df
from tests.llm.support import (
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import column, collect_rows

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "aeioubdklmnrst", "bb": "αειουβδκλμνρστ", "cc": "аеиоубдклмнрст"}


def random_text_in_language(lang, seed, num_words):
    return random_text(seed, num_words).translate(
        str.maketrans(ALPHABETS["aa"], ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text_in_language(lang, n, 1 + n))
        for lang in ALPHABETS
        for n in range(60)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123"), rows[0]]
    training_df = create_local_df(spark, rows, "lang string, text string")
    return train_language_model(training_df, sample_texts=90, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn("abc")
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(257, size=(6, WINDOW_BYTES))
    targets = rng.integers(3, size=6)

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        probabilities = network.window_probabilities(windows)
        network.weights[name] -= delta
        return -np.log(probabilities[np.arange(6), targets]).mean()

    for name, gradient in network.gradients(windows, targets).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    documents = read_table_rows("documents")
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in documents]
    result = collect_rows(predicted_languages(spark, data_folder()))
    assert [row["held_out"] for row in result] == held_out
    is_correct = [
        r["lang_pred"] == d["lang"] for r, d in zip(result, documents) if r["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97 and all(0 <= row["score"] <= 1 for row in result)

    masked = [
        row | {"lang": "xx"} if is_held_out else row
        for row, is_held_out in zip(documents, held_out)
    ]
    pq.write_table(pa.Table.from_pylist(masked), tmp_path / "documents.parquet")
    assert collect_rows(predicted_languages(spark, str(tmp_path))) == result


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    majority_suffix_text = f"{random_text_in_language('aa', 1, 20_000)} {random_text_in_language('bb', 2, 200_000)}"
    texts = [
        None,
        "",
        "12 + 3\n",
        random_text_in_language("cc", 3, 2),
        random_text_in_language("cc", 3, 2),
        majority_suffix_text,
    ]
    result = identify_languages(
        make_corpus_df(spark, [(None, text) for text in texts]), model
    )
    assert (
        model.labels == list(ALPHABETS)
        and get_executed_plan(result).count("identify(") == 1
    )
    rows = collect_rows(result)
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "cc", "cc", "bb"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and 0.8 < rows[-1][
        "score"
    ] < 0.97


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(random_text_in_language(lang, 1, 300) for lang in ALPHABETS)
    documents = make_corpus_df(
        spark,
        enumerate([random_text_in_language("aa", 1, 30), mixed_text, None, "..."]),
    )
    assert filter_by_language_score(documents, model).collect() == documents.take(1)
    assert filter_by_language_score(make_corpus_df(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    untrained_model = train_language_model(
        create_local_df(spark, [], "lang string, text string")
    )
    documents = make_corpus_df(spark, [(1, "words"), (2, "42")])
    assert column(identify_languages(documents, untrained_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert column(filter_by_language_score(documents, untrained_model), "doc_id") == [1]

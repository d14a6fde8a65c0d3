"""Test license scanning against a brute-force comparison. Documents defined here are synthetic."""

import random
import re

import pytest

from chartlake.llm.license_templates import TEMPLATES
from chartlake.llm.licenses import MAX_TEMPLATE_BYTES, read_templates, scan_licenses
from chartlake.llm.queries import license_matches
from tests.llm.support import (
    assert_no_python_udfs,
    make_corpus_df,
    data_folder,
    get_executed_plan,
    random_text,
    read_table_rows,
)
from tests.support import column, collect_rows


def bigrams(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def test_pruned_scan_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    for _, template_text in TEMPLATES:
        words = [word for word in template_text.split() if rng.random() > 0.12]
        texts.append(
            " ".join(
                [*words, random_text(len(texts), rng.randrange(1 + len(words) // 2))]
            )
        )
    templates = [
        (license_id, bigrams(template_text)) for license_id, template_text in TEMPLATES
    ]
    result = collect_rows(scan_licenses(make_corpus_df(spark, enumerate(texts))))

    for row, text in zip(result, texts, strict=True):
        best_match = max(
            (
                2
                * len(text_bigrams & template_bigrams)
                / (len(text_bigrams) + len(template_bigrams)),
                license_id,
            )
            for text_bigrams in map(bigrams, [text, *text.split(". ")])
            for license_id, template_bigrams in templates
        )
        assert (row["dice"], row["license"]) == (
            best_match if best_match[0] >= 0.8 else (None, None)
        )
    assert 20 < sum(row["dice"] is None for row in result) < len(texts) - 20


def test_detects_notices_regardless_of_surrounding_text(spark):
    mit_text = max(
        (
            template_text
            for license_id, template_text in TEMPLATES
            if license_id == "MIT"
        ),
        key=len,
    )
    mit_comment = "\n".join(f"# {line}" for line in mit_text.split("\n"))
    cases = {
        f"Copyright (c) 2020 Some Body\n\n{mit_text}": "MIT",
        f"{mit_comment}\n\n{random_text(1, 900)}": "MIT",
        f"{random_text(2, 200_000)}\n// RELEASED under the  ISC licence!": "ISC",
        "© 2019-2024 Some Body Ltd. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        f"{random_text(3, 30)}. Released under the MIT License. {random_text(4, 30)}": "MIT",
        "Copyright 2020 Some Body. Licensed under the Apache 2.0 License.": "Apache-2.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "She lost her license under the bridge near MIT.": None,
        "license": None,
        "": None,
        None: None,
    }
    rows = [(None, text) for text in cases] * 2
    assert (
        column(scan_licenses(make_corpus_df(spark, rows)), "license")
        == list(cases.values()) * 2
    )
    assert scan_licenses(make_corpus_df(spark, [])).isEmpty()


def test_detects_embedded_multi_paragraph_license(spark):
    license_ids = ["BSD-2-Clause", "BSD-3-Clause", "Zlib"]
    template_texts = [
        max((text for name, text in TEMPLATES if name == license_id), key=len)
        for license_id in license_ids
    ]
    headers = [
        re.sub("(?m)^", "// ", text.replace("the copyright holder", "Acme"))
        for text in template_texts
    ]
    texts = [
        f"{random_text(1, 300)}\n{header}\n{random_text(2, 900)}\n{header}"
        for header in headers
    ]
    result = collect_rows(scan_licenses(make_corpus_df(spark, enumerate(texts))))
    assert [row["license"] for row in result] == license_ids
    for row, text, header in zip(result, texts, headers, strict=True):
        best_match = row["matches"][0]
        assert (best_match["start"], best_match["length"]) == (
            text.index(header),
            len(header),
        )


def test_reads_long_templates_from_directory(spark, tmp_path):
    long_template = "\n\n".join(random_text(n, 30) for n in range(40))
    (tmp_path / "Long 1.0+.txt").write_text(long_template)
    (tmp_path / "README.md").write_text("not a licence")
    templates = read_templates(spark, str(tmp_path))
    assert templates == [("Long 1.0+", long_template)]
    texts = [
        f"{random_text('before', 5000)}\n{long_template}",
        long_template[: len(long_template) // 2],
    ]
    actual = column(
        scan_licenses(make_corpus_df(spark, enumerate(texts)), templates), "license"
    )
    assert actual == ["Long 1.0+", None]

    (tmp_path / "Huge.txt").write_text("x" * MAX_TEMPLATE_BYTES)
    with pytest.raises(ValueError, match="exceed"):
        read_templates(spark, str(tmp_path))


def test_locates_notices_in_all_documents(spark):
    result = license_matches(spark, data_folder())
    assert_no_python_udfs(result)
    assert not re.search("Exchange|Join", get_executed_plan(result))
    rows = collect_rows(result)
    assert {"MIT", "Apache-2.0", "GPL-3.0", None} <= {row["license"] for row in rows}
    for row, document in zip(rows, read_table_rows("documents"), strict=True):
        text = document["text"]
        matched_passages = {
            text[m["start"] : m["start"] + m["length"]] for m in row["matches"]
        }
        verbatim_notices = {
            template_text for _, template_text in TEMPLATES
        }.intersection(text.split("\n"))
        assert verbatim_notices <= matched_passages and all(
            re.search("under|rights", passage) for passage in matched_passages
        )


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_corpus_df(spark, []), [("MIT", "MIT")])

import random
import textwrap
from itertools import pairwise

import pytest

from newsloom.llm import queries
from newsloom.llm.license_scan import scan_licenses
from newsloom.llm.license_templates import TEMPLATES
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, rows, collect_tuples


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(60)]
    templates = {
        f"L{size}": [" ".join(words[:size])] for size in (4, 7, 12, 20, 31, 48)
    }
    texts = [
        " ".join(word for word in words[: rng.randint(2, 60)] if rng.random() > 0.04)
        for _ in range(200)
    ]

    def find_best_match(text):
        bigrams = set(pairwise(text.split()))
        template_bigrams = {
            name: set(pairwise(variants[0].split()))
            for name, variants in templates.items()
        }
        neg_dice, name = min(
            (-2 * len(bigrams & t) / (len(bigrams) + len(t)), n)
            for n, t in template_bigrams.items()
        )
        return (name, pytest.approx(-neg_dice)) if -neg_dice >= 0.8 else (None, None)

    result_df = scan_licenses(corpus(spark, list(enumerate(texts))), templates)
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert collect_tuples(result_df, "doc_id", "license", "dice") == expected


def test_detects_every_template_embedded_in_a_document(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    comments = (textwrap.indent(textwrap.fill(text, 90), " * ") for _, text in cases)
    docs = [
        (n, f"{generate_text(n)}\n *\n{text}\n */\n{generate_text(-n)}")
        for n, text in enumerate(comments)
    ]
    actual = collect_tuples(
        scan_licenses(corpus(spark, docs)), "doc_id", "license", "dice"
    )
    assert actual == [(n, name, 1.0) for n, (name, _) in enumerate(cases)]


def test_detects_multiple_licenses_with_varied_wording(spark):
    text = "\n".join(
        [
            "THIS CODE IS RELEASED UNDER THE MIT LICENCE!",
            "Copyright (c) 2020 Made Up Ltd. All rights reserved.",
            "// SPDX-License-Identifier: MPL-2.0",
            "Nobody at the MIT has a driving license.",
        ]
    )
    (row,) = rows(scan_licenses(corpus(spark, [(1, text)])))
    names = [match["license"] for match in row["licenses"]]
    assert names == ["LicenseRef-Proprietary", "MIT", "MPL-2.0"]


def test_handles_edge_cases_and_conflicting_columns(spark):
    notice = "Licensed under the ISC License"
    docs = [*edge_case_documents(), (None, notice), (905, notice), (905, notice)]
    result_df = scan_licenses(corpus(spark, docs, [*CONFLICTING_COLUMNS, "Dice"]))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "dice",
        "license",
        "licenses",
    ]
    actual = rows(result_df)
    assert len(actual) == len(docs)
    assert all(
        row["license"] == ("ISC" if row["text"] == notice else None) for row in actual
    )
    assert not rows(scan_licenses(corpus(spark, [])))


def test_query_detects_license_notices(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row for row in rows(queries.document_licenses(spark, data_dir))
    }
    for document in read_exported_rows(data_dir, "documents"):
        names = [
            match["license"] for match in results_by_id[document["doc_id"]]["licenses"]
        ]
        if "Released under the MIT License." in document["text"].splitlines():
            assert "MIT" in names
        if "icense" not in document["text"] and "rights" not in document["text"]:
            assert not names

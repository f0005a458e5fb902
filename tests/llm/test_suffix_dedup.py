import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from newsloom.llm import bwt, queries, suffix_dedup
from newsloom.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, collect_tuples


def reference_suffix_dedup(pairs, width=50):
    pairs, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in pairs
    ], {}
    for doc_id, data in sorted(pair for pair in pairs if pair[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in pairs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        retained = bytes(
            byte for byte, flag in zip(data, removal_mask, strict=True) if not flag
        )
        yield doc_id, len(data), len(data) - len(retained), len(
            re.findall(b"x+", removal_mask)
        ), retained


def assert_matches_reference(spark, pairs, width=50, extra=()):
    deduped_df = remove_repeated_substrings(corpus(spark, pairs, extra), width).drop(
        "spans"
    )
    assert Counter(collect_tuples(deduped_df)) == Counter(
        reference_suffix_dedup(pairs, width)
    )


@pytest.mark.parametrize("block_rows", [7, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00ab\xff"])
def test_bwt_matches_naive_suffix_sort(tmp_path, monkeypatch, alphabet, block_rows):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(9)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(30)]
    matrix = np.array([list(string.ljust(12)) for string in strings], np.uint8)
    transform = bwt.build_bwt(
        matrix, np.array([len(string) for string in strings]), str(tmp_path)
    )

    suffixes = [
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    ]
    suffixes.sort(key=lambda entry: (entry[0], -len(strings[entry[1]])))
    suffix_rows = transform.suffix_rows(13)
    for row, (suffix, n, start) in enumerate(suffixes):
        assert suffix_rows[n, start] == row
        assert transform.prefixes[row] == len(
            os.path.commonprefix([suffix, suffixes[row - 1][0]])
        )
        assert start == 0 or transform.symbols[row] == strings[n][start - 1]
    assert not list(tmp_path.iterdir())


def test_respects_min_match_length_and_document_boundaries(spark):
    text = generate_text(1).encode("ascii", "ignore").decode()
    texts = [
        text,
        f"#{text[:49]}#",
        f"#{text[9:59]}#",
        text[100:130],
        text[130:160],
        text[-50:],
    ]
    deduped_df = remove_repeated_substrings(corpus(spark, list(enumerate(texts))))
    assert [n for _, n in collect_tuples(deduped_df, "doc_id", "n_removed")] == [
        0,
        0,
        50,
        0,
        0,
        50,
    ]


@pytest.mark.parametrize("width", [16, 50, 160])
def test_matches_brute_force_on_concatenated_random_substrings(
    spark, many_tasks, width
):
    rng = random.Random(10)
    source = generate_text(2, 400) + "ab" * 150 + "z" * 300
    starts_per_doc = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(80)]
    texts = [
        "".join(source[i : i + rng.randint(1, 4 * width)] for i in starts)
        for starts in starts_per_doc
    ]
    assert_matches_reference(
        spark, [(rng.randint(-30, 30), text) for text in texts], width
    )


def test_splitting_oversized_collections_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COLLECTION_WINDOWS", 600)
    shared_text = generate_text("frequent", 7)
    assert_matches_reference(
        spark,
        [
            (n, f"{generate_text(n % 40, 3)}{shared_text}{generate_text(-n % 70, 3)}")
            for n in range(150)
        ],
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    duplicates = [
        (2**63 - 1, generate_text("long", 900) + generate_text("no id")),
        (None, generate_text("twice")),
    ]
    assert_matches_reference(
        spark, edge_case_documents() + duplicates, extra=CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    "given", [[], [(1, None)], [(1, generate_text(1)), (2, generate_text(2))]]
)
def test_handles_input_without_duplicates(spark, given):
    assert_matches_reference(spark, given)


def test_query_matches_brute_force(spark, tiny_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_exported_rows(tiny_dir, "documents")
    ]
    expected = sorted(
        (*counts, sha256(retained).hexdigest())
        for *counts, retained in reference_suffix_dedup(docs)
    )
    assert collect_tuples(queries.run_suffix_dedup(spark, tiny_dir)) == expected

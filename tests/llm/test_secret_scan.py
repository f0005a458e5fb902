import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from newsloom.llm import queries
from newsloom.llm.secret_scan import max_window_entropy, scan_secrets
from tests.llm.support import CONFLICTING_COLUMNS, corpus, edge_case_documents
from tests.support import read_exported_rows, rows, collect_tuples

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zp3Kx9Lm2Vb8Nw4Rt6Yh1Jd5Fg"
TEXTS = [
    '😀 PassWord\' : "hunter22" and api_key=short',
    "token=token = abcdefgh",
    "ſecret=abcdefgh toKen=abcdefgh",
    "AKIA" + "A" * 15 + " xAKIA" + "B" * 16,
    "secret=" + "a" * 24 + " " + "b" * 23,
    "passwd:aaaaaa, " * 5000,
]


def reference_secret_scan(text):
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            f"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_rules_match_reference_regexes_on_edge_cases(spark):
    docs = [*enumerate(TEXTS), *edge_case_documents()]
    actual = rows(scan_secrets(corpus(spark, docs, [*CONFLICTING_COLUMNS, "secrets"])))
    assert len(actual) == len(docs)
    for row in actual:
        rule_matches = [
            tuple(secret.values())[:3]
            for secret in row["secrets"]
            if secret["entropy"] is None
        ]
        assert rule_matches == reference_secret_scan(row["text"])
    assert not rows(scan_secrets(corpus(spark, [])))


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdef"[: n % 6 + 1], k=8 + n)) for n in range(60)]

    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    docs_df = corpus(spark, list(enumerate(texts)))
    for text, max_entropy in collect_tuples(
        docs_df, "text", f"{max_window_entropy('text', 'abcdef', 8)} AS peak"
    ):
        expected = max(entropy(text[i : i + 8]) for i in range(len(text) - 7))
        assert max_entropy == pytest.approx(expected, abs=1e-6)


def test_entropy_detects_bare_keys_and_allow_list_suppresses_false_positives(spark):
    keys = [RANDOM_KEY, "a" * 300 + RANDOM_KEY + "a" * 300, "9F3C71E0B8A45D26C1F7"]
    non_secrets = [
        "3f2a9c1e-7b4d-4e8a-9c6f-d05b1a2e7c48",
        "src/main/java/QuickBrownFoxJumpsOverLazyDogs",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    docs_df = corpus(spark, list(enumerate(keys + non_secrets)))
    flagged_df = scan_secrets(docs_df).filter("size(secrets) > 0")
    assert collect_tuples(flagged_df, "doc_id", "text") == list(enumerate(keys))
    assert scan_secrets(docs_df, allow_list=[]).filter(
        "size(secrets) > 0"
    ).count() > len(keys)


def test_redacts_overlapping_secrets_once_and_preserves_other_text(spark):
    docs = [
        (1, f"é token={'9f3c71e0b8a45d26' * 2} then {RANDOM_KEY}."),
        (2, None),
        (3, "plain"),
    ]
    redacted_df = scan_secrets(corpus(spark, docs), redact_with="[X]")
    assert collect_tuples(redacted_df) == [
        (1, "é [X] then [X]."),
        (2, None),
        (3, "plain"),
    ]


def test_query_digests_match_reference(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row for row in rows(queries.document_secrets(spark, data_dir))
    }
    for document in read_exported_rows(data_dir, "documents"):
        row, expected = results_by_id[document["doc_id"]], reference_secret_scan(
            document["text"]
        )
        spans = [":".join(map(str, finding)) for finding in expected]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert row["n_hex"] == sum(kind == "hex" for kind, *_ in expected)
        assert set(spans) <= set(row["spans"].split(","))

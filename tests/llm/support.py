"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "words",
    "spans",
    "node",
    "key",
    "score",
    "part",
    "_id",
    "a.b",
]


def generate_text(seed, words=120):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vö za qui dor é fen".split()
    stop_words = ["the", "of", "and", "to", "in"]
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    )
    return " ".join(sentences)


def corpus(spark, pairs, extra=(), key="doc_id"):
    """Build a DataFrame with three partitions from ``(id, text)`` pairs.

    Each ``extra`` column is filled with its own name.
    """
    columns = {
        key: pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{name: pa.array([name] * len(pairs), pa.string()) for name in extra},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def edge_case_documents():
    """Return ``(id, text)`` pairs that cover edge cases.

    These include null and duplicate IDs, duplicate rows, and null, empty, whitespace-only,
    non-ASCII and long texts.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "﻿İstanbul ΟΔΟΣ 日本語 😀 a\x00b"),
        (904, generate_text("long", 60_000)),
        (905, generate_text("twice")),
        (905, generate_text("twice")),
        (905, generate_text("same id")),
        (-7, "x"),
        (None, generate_text("no id")),
        (None, None),
    ]

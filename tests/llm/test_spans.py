import random
import re

from newsloom.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    find_match_spans,
    merge_spans,
    replaced,
)
from tests.llm.support import corpus
from tests.support import rows


def test_merges_overlapping_and_adjacent_spans_preserving_coverage(spark):
    rng = random.Random(1)
    starts_per_row = [
        rng.choices(range(80), k=size) for size in [0, 1, 2, 3, 4, 7, 8, 9, 16, 33]
    ]
    input_rows = [
        ([(start, start + rng.randint(1, 6)) for start in starts],)
        for starts in starts_per_row
    ]
    df = spark.createDataFrame(input_rows, f"given {SPANS_TYPE}")
    for row in rows(
        df.selectExpr(
            "*", f"{merge_spans('given')} AS m", f"{total_span_length('m')} AS n"
        )
    ):
        positions = sorted(
            {pos for span in row["given"] for pos in range(*span.values())}
        )
        assert [pos for span in row["m"] for pos in range(*span.values())] == positions
        assert len(row["m"]) == sum(pos - 1 not in positions for pos in positions)
        assert row["n"] == len(positions)


def test_finds_and_replaces_matches_by_code_point_offset(spark):
    texts = ["", "12", "😀1é22﻿日本333", "none", "7 " * 30_000]
    spans_expr = find_match_spans("text", "[0-9]+")
    df = corpus(spark, list(enumerate(texts))).selectExpr(
        "text", f"{spans_expr} AS found"
    )
    for row in rows(df.selectExpr("*", f"{replaced('text', 'found', '#')} AS edited")):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", row["text"])
        ]
        assert [tuple(match.values()) for match in row["found"]] == expected
        assert row["edited"] == re.sub("[0-9]+", "#", row["text"])

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from newsloom.llm import decontamination, queries, sql
from newsloom.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    measure_contamination,
)
from newsloom.sources.dataset import table_path
from tests.llm.support import CONFLICTING_COLUMNS, corpus, edge_case_documents
from tests.support import assert_same_rows, rows, collect_tuples

# Synthetic benchmark data.
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORDS),
    (2, TWELVE_WORDS),
    (10, TWELVE_WORDS[4:]),
    (3, "Émile ran"),
    (None, "orphan item"),
]
ITEMS_WITHOUT_WORDS = [(4, None), (5, "?!")]
CONTAMINATED_DOCS = [
    (1, "So: ONE, two-three four five six seven eight nine TEN. Done"),
    (2, f"{TWELVE_WORDS} {TWELVE_WORDS} émile ran"),
    (3, "two three four five six seven eight nine ten"),
    (4, "😀 Émile RAN."),
    (None, "an orphan_item"),
]


@pytest.fixture
def benchmark(spark):
    return corpus(
        spark, BENCHMARK_ITEMS + ITEMS_WITHOUT_WORDS, CONFLICTING_COLUMNS, key="item_id"
    )


@pytest.mark.parametrize("broadcast_bytes", [400, 1 << 20])
def test_single_and_multiple_scans_find_same_matches(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    result_df = measure_contamination(corpus(spark, CONTAMINATED_DOCS), benchmark)
    assert collect_tuples(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 3, 2, []),
        (1, 12, 10, [2]),
        (2, 26, 24, [2, 10]),
        (3, 9, 0, []),
        (4, 3, 2, [3]),
    ]


def test_redacts_spans_in_original_text(spark, benchmark):
    assert collect_tuples(
        redact_contaminated_spans(
            corpus(spark, [*CONTAMINATED_DOCS, (9, None)]), benchmark
        )
    ) == [
        (None, "an [removed]"),
        (1, "So: [removed]. Done"),
        (2, "[removed] émile ran"),
        CONTAMINATED_DOCS[2],
        (4, "😀 [removed]."),
        (9, None),
    ]


def test_drops_contaminated_rows_and_keeps_edge_cases(spark, benchmark):
    docs = [
        *edge_case_documents(),
        (905, TWELVE_WORDS),
        (None, TWELVE_WORDS),
        (6, f"{TWELVE_WORDS} x " * 3000),
    ]
    clean_df = drop_contaminated(corpus(spark, docs, CONFLICTING_COLUMNS), benchmark)
    assert collect_tuples(clean_df) == collect_tuples(
        corpus(spark, edge_case_documents(), CONFLICTING_COLUMNS)
    )


def test_splits_words_on_non_alphanumeric_ascii(spark, benchmark):
    chars = [*map(chr, range(258)), "\u2003", "\ufeff", "😀"]
    docs = [
        *enumerate(f"{ch}a{ch}{ch}b{ch}c{ch}" for ch in chars),
        *edge_case_documents(),
    ]
    actual = collect_tuples(
        measure_contamination(corpus(spark, docs), benchmark), "text", "n_words"
    )
    assert len(actual) == len(docs)
    for text, n_words in actual:
        assert n_words == len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or ""))


def test_split_pattern_avoids_character_ranges(spark, benchmark, stored_plans):
    measure_contamination(corpus(spark, CONTAMINATED_DOCS), benchmark).explain(
        "formatted"
    )
    plans = stored_plans()
    assert r"\x00\x01\x02" in plans and not re.search(r"\\x\w\w-\\x", plans)


def test_handles_empty_inputs(spark, benchmark):
    assert not rows(measure_contamination(corpus(spark, []), benchmark))
    assert drop_contaminated(
        corpus(spark, CONTAMINATED_DOCS), benchmark.limit(0)
    ).count() == len(CONTAMINATED_DOCS)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        expected = (
            connection.sql(sql.BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(rows(queries.benchmark_overlap(spark, data_dir)), expected)

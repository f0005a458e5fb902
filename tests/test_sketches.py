"""Sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from pathlib import Path

from newsloom.analytics import sketches
from newsloom.operators import bloom
from newsloom.queries import insights
from tests.support import read_exported_rows, rows, run_sql, collect_tuples


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    ids_by_day = defaultdict(list)
    for row in read_exported_rows(data_dir, "bronze_news"):
        ids_by_day[row["ingested_at"].date()].append(row["article_id"])
    estimates = rows(insights.approx_distinct_articles(spark, data_dir))
    assert len(estimates) == len(ids_by_day)
    for row in estimates:
        assert row["deliveries"] == len(ids_by_day[row["ingest_day"]])
        for column, days in {
            "day_articles": 1,
            "week_articles": 7,
            "total_articles": 9999,
        }.items():
            window_ids = [
                ids_by_day[day]
                for day in ids_by_day
                if 0 <= (row["ingest_day"] - day).days < days
            ]
            exact_count = len(set().union(*window_ids))
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    bronze_df = spark.range(600_000).selectExpr(
        "string(id DIV 3) AS article_id",
        "timestamp_seconds(id % 3 * 4 * 86400) AS ingested_at",
    )
    sketches_df = sketches.daily_sketches(bronze_df)
    assert max(collect_tuples(sketches_df, "length(sketch)"))[0] < 17_000
    for (total,) in collect_tuples(
        sketches.estimate_distinct_articles(sketches_df), "total_articles"
    ):
        assert abs(total - 200_000) < 10_000


def test_approx_lag_percentiles_are_within_error_bounds(spark, data_dir):
    lags_by_source = defaultdict(list)
    for row in run_sql(data_dir, "silver_normalize").to_pylist():
        if row["fetched_at"]:
            lags_by_source[row["source"]].append(
                (row["ingested_at"] - row["fetched_at"]).total_seconds()
            )
    estimates = rows(insights.approx_ingest_lag(spark, data_dir))
    assert len(estimates) == len(lags_by_source)
    for row in estimates:
        sorted_lags = sorted(lags_by_source[row["source"]])
        n = row["deliveries"]
        assert n == len(sorted_lags)
        for column, q in {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}.items():
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert (
                sorted_lags[min_rank - 1] - 0.001
                <= row[column]
                <= sorted_lags[max_rank - 1] + 0.001
            )


def test_heavy_hitter_at_threshold_is_found_among_rare_ids(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 401 = 1 THEN 'rare' ELSE string(id) END"
    bronze_df = spark.range(0, 200_000, 1, 16).selectExpr(f"{id_expr} AS article_id")
    assert collect_tuples(sketches.find_frequent_articles(bronze_df)) == [
        ("just", 1000, 200_000)
    ]


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, store
):
    values_df = spark.range(200_000).selectExpr(
        "sha2(string(id), 256) AS value", "id % 2 = 0 AS added"
    )
    table = store.table("filter", bloom.FILTER)
    filter_df = table.replace(bloom.build_filter(values_df.filter("added"), "value"))
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 4 * 100_000
    )

    membership_df = bloom.with_membership(values_df, "value", filter_df, "maybe")
    positive_counts = dict(
        collect_tuples(membership_df.filter("maybe").groupBy("added").count())
    )
    assert positive_counts[True] == 100_000
    assert positive_counts.get(False, 0) < 500


def test_approx_seen_filter_is_within_error_bounds(spark, data_dir):
    ingested_ids = {
        row["article_id"] for row in read_exported_rows(data_dir, "bronze_news")
    }
    pending_counts = Counter(
        run_sql(data_dir, "topic_to_bronze")["article_id"].to_pylist()
    )
    results = rows(insights.approx_seen_filter(spark, data_dir))
    assert {row["article_id"]: row["messages"] for row in results} == pending_counts
    maybe_seen_ids = {row["article_id"] for row in results if row["maybe_seen"]}
    assert maybe_seen_ids >= ingested_ids & set(pending_counts)
    assert len(maybe_seen_ids - ingested_ids) <= 2 + 0.02 * len(
        set(pending_counts) - ingested_ids
    )

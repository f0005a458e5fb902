"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from newsloom import queries

QUERIES = queries.by_name()


@pytest.fixture
def plan(spark, tiny_dir, no_broadcasts, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(name):
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    """Return the plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "alert_cards",
        "article_identity",
        "article_revisions",
        "coverage_rollup",
        "daily_digest",
        "enrich_failover",
        "feed_churn",
        "feed_fetch",
        "message_validate",
        "ops_summary",
        "quality_checks",
        "search_batch",
        "stale_enrichments",
        "statistics_page",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan, name):
    assert not re.search(
        "Cartesian|Broadcast|Python|Pandas|Arrow", " ".join(operators(plan(name)))
    )


def test_gold_metrics_preaggregates_before_single_shuffle_and_parses_after(plan):
    plan_text = plan("gold_metrics")
    assert operators(plan_text).count("Exchange") == 1
    assert (
        plan_text.index("partial_min_by")
        < plan_text.index("hashpartitioning")
        < plan_text.index("from_json")
    )
    assert plan_text.count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "bronze_counts",
        "backlog_history",
        "enrich_failover",
        "headline_counts",
        "ops_summary",
    ],
)
def test_unused_payload_column_is_pruned(plan, name):
    assert "payload" not in plan(name)


def test_recorded_responses_are_scanned_once_for_all_models(plan):
    assert len(re.findall(r"ReadSchema: .*error_text", plan("enrich_failover"))) == 1


def test_filter_does_not_duplicate_json_parsing(plan):
    assert plan("approx_seen_filter").count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["latest_articles", "pending_batch", "recent_runs", "feed_preview"]
)
def test_top_k_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("name", ["search_batch", "daily_digest", "keyword_trends"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_alerts_feed_pushes_down_article_id_filter(plan):
    assert re.search(r"PushedFilters: \[.*In\(article_id", plan("alerts_feed"))


def test_search_parses_each_article_once(spark, tiny_dir, stored_plans):
    QUERIES["article_search"](spark, tiny_dir, "urgent%plan")
    assert stored_plans().count("from_json") == 1


def test_article_revisions_uses_at_most_four_shuffles(plan):
    assert operators(plan("article_revisions")).count("Exchange") <= 4

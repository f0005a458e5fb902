import logging
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest

from newsloom import schemas
from newsloom.clock import make_stepping_clock
from newsloom.plans import cycle
from newsloom.queries import cycles as queries
from newsloom.queries.export import UNTHROTTLED_ALLOWANCE
from newsloom.sources.dataset import AS_OF
from newsloom.sources.tables import create_local_df
from newsloom.sources.topics import FolderTopic
from tests import plain_feeds
from tests.support import (
    START,
    assert_same_rows,
    read_exported_rows,
    message,
    make_topic_record,
    make_recorded_failover,
    rows,
    run_sql,
    collect_tuples,
)

COUNTERS = ("fetched", "new_articles", "ai_calls", "failures")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def settings(spark, store):
    failover = make_recorded_failover(spark, dict.fromkeys("abc", "A ok"))
    allowance = replace(UNTHROTTLED_ALLOWANCE, cycle_cap=2)
    return cycle.CycleSettings(
        store, failover, allowance, clock=make_stepping_clock(START)
    )


def publish(topic, *values):
    records_df = create_local_df(
        topic.spark, [make_topic_record(0, v) for v in values], schemas.TOPIC_RECORDS
    )
    topic.publish(records_df.coalesce(1))


def logged(store):
    return [row[1:] for row in collect_tuples(store.runs.read(), "run_at", *COUNTERS)]


def test_idle_cycle_processes_backlog(topic, settings, caplog):
    publish(topic, *map(message, "aabc"), "junk")
    with caplog.at_level(logging.INFO, "newsloom.plans.cycle"):
        runs = [cycle.run_cycle(topic, settings) for _ in range(2)]
    assert logged(settings.store) == [(4, 3, 2, 0), (0, 0, 1, 0)]
    assert [run.dead_letters for run in runs] == [1, 0]
    assert sum(line.startswith("cycle run_at=") for line in caplog.messages) == 2


def test_cycle_logs_new_articles_without_count_action(
    spark, topic, settings, monkeypatch
):
    for article_ids in ("aab", "bc"):
        publish(topic, *map(message, article_ids))
        with monkeypatch.context() as patch:
            patch.setattr(type(spark.range(0)), "count", lambda _: 1 / 0)
            cycle.stream_cycles(topic, settings, every_s=None)
    assert logged(settings.store) == [(3, 2, 2, 0), (2, 1, 1, 0)]


def test_failed_quality_check_skips_enrichment_and_keeps_earlier_writes(
    spark, topic, settings
):
    store = settings.store
    untitled_row = {
        "article_id": "z",
        "payload": "{}",
        "kafka_offset": 0,
        "ingested_at": START,
    }
    store.bronze.append(create_local_df(spark, [untitled_row], schemas.BRONZE))
    publish(topic, message("a"))
    assert cycle.run_cycle(topic, settings).failed_stage == "refresh"
    assert logged(store) == [(1, 0, 0, 1)]
    assert (store.gold.read().count(), store.enrichments.read().count()) == (2, 0)


def test_stream_replays_batch_after_ingestion_failure(topic, settings, monkeypatch):
    publish(topic, message("a"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="was not landed"
    ):
        patch.setattr(settings.store.bronze, "append", lambda *_: 1 / 0)
        cycle.stream_cycles(topic, settings, every_s=None)
    cycle.stream_cycles(topic, settings, every_s=None)
    cycle.stream_cycles(topic, settings, every_s=None)
    assert logged(settings.store) == [(0, 0, 0, 1), (1, 1, 1, 0)]


def test_long_running_stream_runs_cycles_with_and_without_new_records(
    spark, topic, settings
):
    deadline = time.monotonic() + 180
    store = settings.store
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(cycle.stream_cycles, topic, settings, 0.5)
        try:
            publish(topic, *map(message, "abc"))
            while sum(ai_calls for _, _, ai_calls, _ in logged(store)) < 3:
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.5)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert [run for run in logged(store) if any(run)] == [(3, 3, 2, 0), (0, 0, 1, 0)]


def expected_cycle_rows(data_dir, num_cycles):
    """Yield expected rows for ``num_cycles`` successful cycles; only the first ingests records."""
    ingested_count = run_sql(data_dir, "topic_to_bronze").num_rows
    new_articles = run_sql(data_dir, "stream_dedup").to_pylist()
    queue = run_sql(data_dir, "unenriched_articles").to_pylist()
    enriched_ids = {
        row["article_id"] for row in read_exported_rows(data_dir, "ai_results")
    }
    queue += [
        article for article in new_articles if article["article_id"] not in enriched_ids
    ]
    queue.sort(key=lambda article: article["article_id"])
    queue.sort(
        key=lambda article: (bool(article["published"]), article["published"]),
        reverse=True,
    )
    status_by_id = {
        row["article_id"]: row["status"]
        for row in run_sql(data_dir, "first_turns").to_pylist()
    }
    remaining_budget = run_sql(data_dir, "daily_budget")["remaining"][0].as_py()
    bronze_counts = run_sql(data_dir, "bronze_counts").to_pylist()[0]

    for cycle_index in range(num_cycles):
        pending_ids = [
            a["article_id"] for a in queue if a["article_id"] not in enriched_ids
        ]
        batch = pending_ids[: min(10, remaining_budget)]
        remaining_budget -= len(batch)
        for article_id in batch:
            if status_by_id.get(article_id) == "quota_exhausted":
                break
            enriched_ids |= (
                {article_id} if status_by_id.get(article_id) == "enriched" else set()
            )
        yield {
            "fetched": 0 if cycle_index else ingested_count,
            "published": 0 if cycle_index else ingested_count,
            "new_articles": 0 if cycle_index else len(new_articles),
            "ai_calls": len(batch),
            "failures": 0,
            "dead_letters": (
                0
                if cycle_index
                else len(read_exported_rows(data_dir, "raw_topic")) - ingested_count
            ),
            "bronze_rows": bronze_counts["deliveries"] + ingested_count,
            "articles": bronze_counts["articles"] + len(new_articles),
            "enriched": len(enriched_ids),
        }


def test_single_cycle_on_export_reports_expected_metrics(spark, data_dir):
    (run,) = rows(queries.scheduler_cycle(spark, data_dir))
    assert run.pop("duration_s") > 0
    assert run == {"run_at": AS_OF, **next(expected_cycle_rows(data_dir, 1))}


def test_cycles_recover_after_failed_refresh(spark, data_dir):
    first, second = expected_cycle_rows(data_dir, 2)
    failed = first | {"new_articles": 0, "ai_calls": 0, "failures": 1}
    failed["articles"] -= first["new_articles"]
    failed["enriched"] = len(read_exported_rows(data_dir, "ai_results"))
    expected = [
        failed,
        first | {"fetched": 0, "published": 0, "dead_letters": 0},
        second,
    ]
    assert_same_rows(
        rows(queries.cycle_failure_recovery(spark, data_dir).drop("duration_s")),
        [
            {"run_at": AS_OF + timedelta(minutes=5 * n), **run}
            for n, run in enumerate(expected)
        ],
    )


def test_feeds_to_alerts_matches_reference(spark, data_dir):
    messages = plain_feeds.published_messages(data_dir)
    messages.sort(
        key=lambda m: (m["fetched_at"], m["producer_id"], m["list_pos"], m["entry_no"])
    )
    first_message_by_id = {
        message["article_id"]: message for message in reversed(messages)
    }
    delivery_counts = Counter(message["article_id"] for message in messages)
    expected = []
    for result in run_sql(data_dir, "first_turns").to_pylist():
        if (first_message := first_message_by_id.get(result["article_id"])) and (
            result["importance"] or 0
        ) >= 7:
            space_count = (
                re.sub("<[^>]*>", " ", first_message["content"]).strip("  ").count(" ")
            )
            expected.append(
                {
                    n: first_message[n]
                    for n in ("article_id", "title", "url", "source", "published")
                }
                | {
                    n: result[n]
                    for n in ("importance", "category", "sentiment", "summary", "model")
                }
                | {"reading_time_min": space_count // 200 + 1}
                | {"deliveries": delivery_counts[result["article_id"]]}
            )
    assert expected
    assert_same_rows(rows(queries.feeds_to_alerts(spark, data_dir)), expected)

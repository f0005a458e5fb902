"""Final streaming results are independent of micro-batch boundaries, arrival order and replays."""

import pytest

from newsloom import schemas
from newsloom.plans.refresh import rebuild_silver
from newsloom.queries import streams as queries
from newsloom.queries.export import Export
from newsloom.sources.dataset import AS_OF
from newsloom.sources.tables import create_local_df
from newsloom.streaming import articles, runner, scores, traffic
from newsloom.streaming.replay import StreamReplay
from tests import plain_feeds
from tests.support import (
    assert_same_rows,
    at,
    make_bronze_row,
    rows,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Make the second batch fail once after all its writes, and restart the stream."""
    run_stream = runner.run_stream
    processed_labels = []

    def run_with_crash(stream, process_batch, *args):
        def process_and_crash(batch_df, label):
            process_batch(batch_df, label)
            processed_labels.append(label)
            assert len(processed_labels) != 2

        try:
            run_stream(stream, process_and_crash, *args)
        except Exception:
            if len(processed_labels) != 2:
                raise
            run_stream(stream, process_and_crash, *args)

    for module in (runner, articles, scores, traffic):
        monkeypatch.setattr(module, "run_stream", run_with_crash)
    yield
    assert len(processed_labels) == 4 and processed_labels[1] == processed_labels[2]


def compute_expected_changes(data_dir):
    last_text_by_key, changes = {}, []
    for entry, message in plain_feeds.entry_messages(data_dir):
        key = (entry["feed_url"], message["article_id"])
        text = (message["title"], message["content"])
        if last_text_by_key.get(key) != text:
            change_type = "edited" if key in last_text_by_key else "new"
            changes.append(
                (
                    entry["entry_id"],
                    *key,
                    change_type,
                    message["title"],
                    entry["fetched_at"],
                )
            )
        last_text_by_key[key] = text
    return sorted(changes)


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup",
        "stream_alerts",
        "stream_enrichment_stats",
        "stream_source_volume",
        "stream_dead_letter_rate",
        "stream_article_presence",
        "stream_overdue_articles",
    ],
)
def test_batch_replay_is_idempotent(spark, tiny_dir, crash_after_second_batch, name):
    result_df = getattr(queries, name)(spark, tiny_dir)
    assert_same_rows(rows(result_df), run_sql(tiny_dir, name).to_pylist())


def test_feed_changes_match_reference_on_export(spark, data_dir):
    assert collect_tuples(
        queries.stream_feed_changes(spark, data_dir)
    ) == compute_expected_changes(data_dir)


def test_feed_changes_match_reference_on_edge_cases_after_replay(
    spark, odd_dir, many_tasks, crash_after_second_batch
):
    assert collect_tuples(
        queries.stream_feed_changes(spark, odd_dir)
    ) == compute_expected_changes(odd_dir)


def test_feed_changes_are_published_with_article_id_as_key(spark, tiny_dir, store):
    export = Export(spark, tiny_dir)
    topic = export.new_topic()
    entries = StreamReplay(export.table("parsed_entries"), "0", portions=1)
    entries.deliver()
    articles.FeedChanges(store).run(entries.stream(), topic)
    assert collect_tuples(topic.read(), "string(record_key)") == sorted(
        (change[2],) for change in compute_expected_changes(tiny_dir)
    )


def test_enrichment_stats_handle_writes_in_reverse_order(spark, odd_dir):
    export = Export(spark, odd_dir)
    job = scores.EnrichmentStats(export.store("enrichments"))
    writes = StreamReplay(export.table("ai_updates"), "-write_id", portions=4)
    while writes.deliver():
        job.run(writes.stream())
    assert_same_rows(
        rows(job.stats()), run_sql(odd_dir, "stream_enrichment_stats").to_pylist()
    )


def test_enrichments_can_arrive_before_articles(spark, odd_dir, store):
    export = Export(spark, odd_dir)
    job = articles.ScoringDeadlineMonitor(store)
    arrivals = StreamReplay(export.bronze(), "-unix_micros(ingested_at)", portions=2)
    enrichments = StreamReplay(export.enrichments(), "0")
    enrichments.deliver_rest()
    job.run(arrivals.stream(), enrichments.stream())
    assert rows(job.overdue(AS_OF)) == []
    while arrivals.deliver():
        job.run(arrivals.stream(), enrichments.stream())
    expected = run_sql(odd_dir, "stream_overdue_articles").to_pylist()
    assert_same_rows(rows(job.overdue(AS_OF)), expected)


def test_late_event_merges_two_sessions(spark, store):
    events = [
        make_bronze_row("a", n, fetched_at=at(m).isoformat())
        for n, m in enumerate([0, 30, 15])
    ]
    replay = StreamReplay(
        create_local_df(spark, events, schemas.BRONZE), "kafka_offset"
    )
    job = articles.ArticleSessionizer(store)
    snapshots = []
    while replay.deliver():
        job.run(replay.stream())
        snapshots.append(
            collect_tuples(job.sessions(), "first_seen", "last_seen", "deliveries")
        )
    assert snapshots[-2:] == [
        [(at(0), at(0), 1), (at(30), at(30), 1)],
        [(at(0), at(30), 3)],
    ]


def test_lost_checkpoint_does_not_duplicate_notifications(spark, tiny_dir, monkeypatch):
    export = Export(spark, tiny_dir)
    store = export.store("bronze", "enrichments")
    rebuild_silver(store)
    job = scores.AlertNotifier(store)
    writes = StreamReplay(export.table("ai_updates"), "write_id")
    writes.deliver()
    job.run(writes.stream())
    writes.deliver_rest()
    monkeypatch.setattr(
        store, "position", lambda name: f"{store.root}/new-positions/{name}"
    )
    job.run(writes.stream())
    assert_same_rows(
        rows(job.notifications()), run_sql(tiny_dir, "stream_alerts").to_pylist()
    )

"""Queries that run the streaming jobs by replaying an export.

Each job stops after every batch and restarts from its checkpoint, as it would under a scheduler.
Results are read from the job's output tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.clock import make_stepping_clock
from newsloom.plans.refresh import rebuild_silver
from newsloom.queries.export import Export
from newsloom.sources.dataset import AS_OF
from newsloom.streaming import articles, scores, traffic
from newsloom.streaming.replay import StreamReplay


def stream_dedup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Deduplicate the stream, keeping the first valid record of each article not yet stored."""
    export = Export(spark, data_dir)
    store = export.store("silver")
    records = StreamReplay(export.table("raw_topic"), "kafka_offset")
    clock = make_stepping_clock(now)
    while records.deliver():
        articles.append_new_articles(records.stream(), store, clock)
    return store.silver.read(after=0).select(
        "article_id",
        "kafka_offset",
        "title",
        "url",
        "source",
        "published",
        "content_clean",
    )


def stream_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only new and updated feed entries, and return the published changes."""
    export = Export(spark, data_dir)
    job = articles.FeedChanges(export.store())
    topic = export.new_topic()
    entries = StreamReplay(export.table("parsed_entries"), "unix_micros(fetched_at)")
    while entries.deliver():
        job.run(entries.stream(), topic)
    return job.changes().select(
        "entry_id", "feed_url", "article_id", "change_type", "title", "fetched_at"
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification per article that an enrichment update turns into an alert."""
    export = Export(spark, data_dir)
    store = export.store("bronze", "enrichments")
    rebuild_silver(store)
    job = scores.AlertNotifier(store)
    updates = StreamReplay(export.table("ai_updates"), "write_id")
    while updates.deliver():
        job.run(updates.stream())
    return job.notifications()


def stream_enrichment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain article counts by category and importance as enrichment updates arrive."""
    export = Export(spark, data_dir)
    job = scores.EnrichmentStats(export.store("enrichments"))
    updates = StreamReplay(export.table("ai_updates"), "write_id")
    while updates.deliver():
        job.run(updates.stream())
    return job.stats()


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and articles per source and hour, including late-arriving messages."""
    export = Export(spark, data_dir)
    job = traffic.SourceVolume(export.store())
    records = StreamReplay(export.table("raw_topic"), "kafka_offset")
    while records.deliver():
        job.run(records.stream())
    return job.counts()


def stream_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of invalid records over a 15-minute sliding window."""
    export = Export(spark, data_dir)
    job = traffic.DeadLetterRate(export.store())
    records = StreamReplay(export.table("raw_topic"), "kafka_offset")
    while records.deliver():
        job.run(records.stream())
    return job.rates()


def stream_article_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated deliveries to measure how long each article stays in the feeds."""
    export = Export(spark, data_dir)
    job = articles.ArticleSessionizer(export.store())
    deliveries = StreamReplay(export.bronze(), "unix_micros(ingested_at)")
    while deliveries.deliver():
        job.run(deliveries.stream())
    return job.sessions()


def stream_overdue_articles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find articles that were not scored within three cycles of ingestion."""
    export = Export(spark, data_dir)
    job = articles.ScoringDeadlineMonitor(export.store())
    arrivals = StreamReplay(
        export.bronze().select("article_id", "ingested_at"), "unix_micros(ingested_at)"
    )
    enrichments = StreamReplay(
        export.enrichments().select("article_id", "processed_at"),
        "unix_micros(processed_at)",
    )
    while any([arrivals.deliver(), enrichments.deliver()]):
        job.run(arrivals.stream(), enrichments.stream())
    return job.overdue(now)

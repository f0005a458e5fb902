"""Producer queries: feed lists, downloads, entries and messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import feeds as feed_reports
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators import feeds
from newsloom.operators.messages import to_records
from newsloom.plans import producer
from newsloom.queries.export import Export
from newsloom.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    small_python_batches,
)
from newsloom.settings import RetryPolicy
from newsloom.sources.dataset import read_table
from newsloom.sources.folders import qualify_path
from newsloom.sources.senders import FolderSender, Sender
from newsloom.sources.topics import Topic
from newsloom.sources.transports import HttpTransport, Transport

log = logging.getLogger(__name__)


def feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each producer's feed list into one row per URL, with its source name."""
    return feeds.listings(read_table(spark, data_dir, "feed_lists"))


def feed_fetch(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Classify each recorded poll as fetched or skipped, given the timeout and retry limit."""
    return feeds.resolve_poll_outcomes(
        read_table(spark, data_dir, "feed_responses"), policy
    )


def feed_fetch_live(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = HttpTransport(),
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Download every listed feed from its live server, reporting each skipped feed's last error."""
    responses = transport.poll(feed_sources(spark, data_dir), policy)
    error_expr = "coalesce(error_text, concat('status ', http_status, ' after ', wait_ms, ' ms'))"
    errors = responses.groupBy("feed_url").agg(
        *to_aliased_columns(
            last_error=f"max_by(IF({feeds.succeeded(policy)}, NULL, {error_expr}), attempt)"
        )
    )
    polls = feeds.resolve_poll_outcomes(responses, policy).drop(
        "polled_at", "response_id"
    )
    return polls.join(errors, "feed_url")


def _load_parsed_documents(
    spark: SparkSession, data_dir: str, salvage: bool
) -> DataFrame:
    ok_responses = (
        Export(spark, data_dir).to_parse("feed_responses").filter("http_status < 400")
    )
    return feeds.parse_documents(ok_responses.select("response_id", "body"), salvage)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every valid RSS or Atom response and log the parse failure count."""
    with small_python_batches(spark):
        documents, metrics = materialize_with_metrics(
            _load_parsed_documents(spark, data_dir, salvage=False),
            unreadable="count(problem)",
        )
    if metrics["unreadable"]:
        log.warning("unreadable feed documents: %d", metrics["unreadable"])
    return feeds.explode_entries(documents, ["response_id"])


def feed_recover_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries recovered from malformed documents, with sanitized HTML and the ``problem``."""
    malformed = _load_parsed_documents(spark, data_dir, salvage=True).filter(
        "problem IS NOT NULL"
    )
    return feeds.sanitize_entries(
        feeds.explode_entries(malformed, ["response_id", "problem"])
    )


def published_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's publish time in UTC and the date field it came from."""
    entries = feeds.with_publish_time(
        Export(spark, data_dir).to_parse("parsed_entries")
    )
    return entries.select("entry_id", "published_at", "taken_from")


def article_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's stable article id and what it was derived from."""
    entries = feeds.with_identity(Export(spark, data_dir).to_parse("parsed_entries"))
    return entries.select("entry_id", "article_id", "basis")


def entry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all feed entries to messages, without deduplicating."""
    return feeds.to_messages(
        Export(spark, data_dir).to_parse("parsed_entries"), ["entry_id"]
    )


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every entry's message as a keyed JSON record, and return the records."""
    records = materialize(to_records(entry_messages(spark, data_dir), ["entry_id"]))
    Export(spark, data_dir).new_topic().publish(records)
    return records


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Poll every listed feed, publish its entries to a topic, and return the messages sent."""
    export = Export(spark, data_dir)
    return producer.publish(export.harvest(transport), topic or export.new_topic()).sent


def _create_folder_sender(spark: SparkSession) -> Sender:
    return FolderSender(qualify_path(spark, new_scratch_path(spark, "endpoint")))


def feed_ingest_http(
    spark: SparkSession, data_dir: str, sender: Sender | None = None
) -> DataFrame:
    """Post the messages in one request per producer and poll time, and return the requests."""
    return producer.post(
        Export(spark, data_dir).harvest(), sender or _create_folder_sender(spark)
    ).sent


def rest_batches(
    spark: SparkSession, data_dir: str, sender: Sender | None = None
) -> DataFrame:
    """Post one request per listing and poll time, so body size does not grow with the feed list."""
    poll_result = Export(spark, data_dir).harvest()
    return producer.post(
        poll_result, sender or _create_folder_sender(spark), per_feed=True
    ).sent


def feed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed polls of listed feeds, with the reason for each."""
    export = Export(spark, data_dir)
    return producer.find_failed_polls(export.table("feed_lists"), export.transport())


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 newest messages, before any deduplication."""
    return feed_reports.preview_latest_messages(
        Export(spark, data_dir).to_parse("parsed_entries")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are dead, flaky, unreadable, unlisted or never polled."""
    export = Export(spark, data_dir)
    return feed_reports.health(
        export.table("feed_lists"), export.table("feed_responses")
    )


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many entries in each poll are new since the same feed's previous poll."""
    return feed_reports.compute_feed_churn(
        Export(spark, data_dir).to_parse("parsed_entries")
    )

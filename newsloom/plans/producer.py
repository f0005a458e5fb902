"""The producer: poll every listed feed and publish each entry as a message.

It is stateless and resends entries on every poll. They are deduplicated in silver.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators import feeds
from newsloom.operators.messages import build_request_bodies, to_records
from newsloom.operators.skew import salted_lookup
from newsloom.session import materialize_with_metrics, small_python_batches
from newsloom.settings import RetryPolicy
from newsloom.sources.senders import Sender, send_all
from newsloom.sources.topics import Topic
from newsloom.sources.transports import Transport

log = logging.getLogger(__name__)

# Sort keys that put messages in the order producers fetched them.
FETCH_ORDER = ("fetched_at", "producer_id", "list_pos", "entry_no")


@dataclass(frozen=True)
class PollResult:
    """The result of polling the feeds; ``fetched`` is the row count of ``messages``."""

    listings: DataFrame
    polls: DataFrame
    messages: DataFrame
    failures: DataFrame
    fetched: int


@dataclass(frozen=True)
class ProducerReport:
    """A producer run's sent messages or requests, failed polls and message counts."""

    sent: DataFrame
    failures: DataFrame
    fetched: int
    published: int


def _poll_feeds(
    listings: DataFrame, transport: Transport, policy: RetryPolicy, salvage: bool
) -> tuple[DataFrame, DataFrame]:
    """Poll the listed feeds and return each poll's outcome and the parsed documents."""
    responses = transport.poll(listings, policy)
    outcomes = feeds.resolve_poll_outcomes(responses, policy).drop("body_bytes")
    polls, metrics = materialize_with_metrics(
        outcomes.join(listings.select("feed_url").distinct(), "feed_url", "left_semi"),
        skipped="count_if(outcome = 'skipped')",
    )
    if metrics["skipped"]:
        log.warning("polls skipped=%d", metrics["skipped"])
    return polls, feeds.parse_fetched_documents(polls, responses, salvage)


def _get_skipped_polls(polls: DataFrame) -> DataFrame:
    return polls.filter("outcome = 'skipped'").selectExpr(
        "feed_url",
        "polled_at",
        "'no good answer in ' || attempts || ' attempts' AS problem",
    )


def find_failed_polls(
    feed_lists: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return polls of listed feeds that failed to fetch or parse, and why. Builds no messages."""
    polls, documents = _poll_feeds(
        feeds.listings(feed_lists), transport, policy, salvage=False
    )
    parse_failures = documents.filter("problem IS NOT NULL").select(
        "feed_url", "polled_at", "problem"
    )
    return _get_skipped_polls(polls).union(parse_failures)


def harvest(
    feed_lists: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    salvage: bool = False,
) -> PollResult:
    """Build one message per listing, poll and entry. Failures are isolated and reported.

    A feed is downloaded and parsed once, however many producers list it. With ``salvage``,
    readable entries are recovered from malformed documents. This is off by default, because silver
    would keep a truncated entry even after the next poll returns the complete one.
    """
    listings = feeds.listings(feed_lists).drop("source")
    polls, documents = _poll_feeds(listings, transport, policy, salvage)
    # The outer explode keeps documents without entries, so their errors are stored with the messages.
    entries = documents.selectExpr(
        "feed_url",
        "polled_at",
        "problem",
        "posexplode_outer(entries) AS (entry_no, entry)",
    )
    problem_expr = """CASE WHEN NOT decoded THEN 'entry ' || entry_no || ' cannot be decoded'
        WHEN coalesce(entry_no, 0) = 0 THEN problem END"""
    with small_python_batches(feed_lists.sparkSession):
        decoded_entries, parse_metrics = materialize_with_metrics(
            feeds.decode_entries(
                entries.selectExpr(
                    "* EXCEPT (entry)", "polled_at AS fetched_at", "entry.*"
                ),
                ["feed_url", "problem", "entry_no"],
            ).selectExpr("* EXCEPT (problem)", f"{problem_expr} AS problem"),
            unreadable="count(problem)",
        )
    if parse_metrics["unreadable"]:
        log.warning("documents or entries unreadable=%d", parse_metrics["unreadable"])

    # Salt the join so that a feed listed by many producers is spread across tasks.
    valid_entries = decoded_entries.filter("entry_no IS NOT NULL AND decoded")
    listing_entries = salted_lookup(
        listings, valid_entries, ["feed_url"], "producer_id, list_pos"
    )
    messages, message_metrics = materialize_with_metrics(
        listing_entries.selectExpr(
            "producer_id", "list_pos", "entry_no", *schemas.MESSAGE.names
        ),
        fetched="count(*)",
    )
    parse_failures = decoded_entries.filter("problem IS NOT NULL").select(
        "feed_url", "fetched_at", "problem"
    )
    return PollResult(
        listings,
        polls,
        messages,
        _get_skipped_polls(polls).union(parse_failures),
        message_metrics["fetched"],
    )


def publish(
    poll_result: PollResult, topic: Topic, ordered: bool = False
) -> ProducerReport:
    """Publish one keyed record per message, raising on failure.

    Silver keeps the duplicate with the lowest offset. ``ordered`` makes that the earliest fetched,
    at the cost of a sort; this matters when ``poll_result`` spans several polls.
    """
    sort_keys = FETCH_ORDER if ordered else ()
    published = topic.publish(to_records(poll_result.messages, sort_keys), sort_keys)
    return _build_report(poll_result.messages, poll_result, published)


def post(
    poll_result: PollResult,
    sender: Sender,
    policy: RetryPolicy = RetryPolicy(),
    per_feed: bool = False,
) -> ProducerReport:
    """Post the messages in one request per producer and poll time, raising on failure.

    Each request is built in a single task. For producers with very long feed lists, ``per_feed``
    sends one request per listing instead, which is never much larger than the feed document.
    """
    keys = ["producer_id", "polled_at", *(["list_pos"] if per_feed else [])]
    messages = poll_result.messages.selectExpr("*", "fetched_at AS polled_at")
    listing_polls = salted_lookup(
        poll_result.listings, poll_result.polls, ["feed_url"], "producer_id, list_pos"
    )
    count_rows = listing_polls.selectExpr(*keys, "0L AS n").union(
        messages.selectExpr(*keys, "1L")
    )
    message_counts = count_rows.groupBy(*keys).agg(
        *to_aliased_columns(fetched="sum(n)")
    )
    bodies = build_request_bodies(
        message_counts, messages, keys, ["list_pos", "entry_no"]
    )
    name_parts_sql = ", ".join(
        key.replace("polled_at", "unix_micros(polled_at)") for key in keys
    )
    requests = bodies.selectExpr(
        "*", f"concat_ws('-', {name_parts_sql}) AS request_name"
    )
    with small_python_batches(requests.sparkSession):
        sent, metrics = materialize_with_metrics(
            send_all(requests, sender, policy), published="coalesce(sum(published), 0)"
        )
    receipts = sent.selectExpr(*keys, "fetched", "published", "keys_digest", "body")
    return _build_report(receipts, poll_result, metrics["published"])


def _build_report(
    sent: DataFrame, poll_result: PollResult, published: int
) -> ProducerReport:
    log.info("producer fetched=%d published=%d", poll_result.fetched, published)
    return ProducerReport(sent, poll_result.failures, poll_result.fetched, published)

"""Convert feed settings to listings, HTTP responses to poll outcomes, and entries to messages."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, once
from newsloom.functions.feed_xml import parse_feed
from newsloom.functions.identity import article_id, identity_basis, extract_source_name
from newsloom.functions.markup import decode_entities, sanitize_html
from newsloom.functions.text import strip_white_space
from newsloom.functions.times import (
    normalize_feed_time,
    parse_feed_time,
    format_utc_timestamp,
    null_if_year_out_of_range,
)
from newsloom.operators.skew import repartition_small_scan
from newsloom.settings import RetryPolicy


def listings(feed_lists: DataFrame) -> DataFrame:
    """Explode each producer's comma-separated feed URLs, dropping blanks but keeping duplicates."""
    trimmed_urls = (
        f"transform(split(feed_urls, ','), piece -> {strip_white_space('piece')})"
    )
    urls = feed_lists.selectExpr(
        "producer_id",
        f"posexplode(array_remove({trimmed_urls}, '')) AS (list_pos, feed_url)",
    )
    return urls.selectExpr("*", f"{extract_source_name('feed_url')} AS source")


def succeeded(policy: RetryPolicy) -> str:
    """Return a SQL predicate for a successful response: status below 400, within the timeout."""
    return (
        f"coalesce(http_status < 400 AND wait_ms <= {policy.timeout_s * 1000}, false)"
    )


def resolve_poll_outcomes(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per feed and poll time: ``fetched`` on the first success, else ``skipped``.

    Attempts logged more than once are deduplicated, keeping the lowest ``response_id``.
    """
    successful_response = (
        f"IF({succeeded(policy)} AND attempt BETWEEN 1 AND {policy.attempts}, "
        "struct(attempt, response_id, coalesce(octet_length(body), 0L) AS body_bytes), NULL)"
    )
    attempts = responses.groupBy("feed_url", "polled_at", "attempt").agg(
        *to_aliased_columns(answer=f"min_by({successful_response}, response_id)")
    )
    polls = attempts.groupBy("feed_url", "polled_at").agg(
        *to_aliased_columns(winner="min(answer)")
    )
    attempt_count = f"coalesce(winner.attempt, {policy.attempts})"
    cumulative_backoffs = ", ".join(map(str, accumulate(policy.waits())))
    return polls.selectExpr(
        "feed_url",
        "polled_at",
        "IF(winner IS NULL, 'skipped', 'fetched') AS outcome",
        f"{attempt_count} AS attempts",
        f"element_at(array({cumulative_backoffs}), {attempt_count}) AS backoff_s",
        "winner.response_id",
        "winner.body_bytes",
    )


def parse_documents(responses: DataFrame, salvage: bool = False) -> DataFrame:
    """Replace ``body`` with its parsed ``entries`` and, for an invalid feed, a ``problem``."""
    other_columns = [name for name in responses.columns if name != "body"]
    parsed = responses.select(
        *other_columns, parse_feed("body", salvage).alias("document")
    )
    return parsed.selectExpr(*other_columns, "document.*")


def parse_fetched_documents(
    polls: DataFrame, responses: DataFrame, salvage: bool = False
) -> DataFrame:
    """Parse only the first successful response of each fetched poll."""
    poll_keys = polls.select("response_id", "feed_url", "polled_at")
    bodies = repartition_small_scan(responses.select("response_id", "body")).join(
        poll_keys, "response_id"
    )
    return parse_documents(bodies, salvage)


def explode_entries(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per entry, with its zero-based position in the document as ``entry_no``."""
    entries = documents.selectExpr(*keep, "posexplode(entries) AS (entry_no, entry)")
    return entries.selectExpr(*keep, "entry_no", "entry.*")


def sanitize_entries(entries: DataFrame) -> DataFrame:
    """Sanitize the HTML in titles and summaries for safe display."""
    return entries.withColumns(
        {name: sanitize_html(name) for name in ("title", "summary")}
    )


def with_publish_time(entries: DataFrame) -> DataFrame:
    """Add ``published_at``: the publish date if parseable, else the update date, else null."""
    normalized = entries.selectExpr(
        "*",
        *(
            f"{normalize_feed_time(name)} AS _{name}"
            for name in ("published", "updated")
        ),
    )
    parsed = normalized.selectExpr(
        "*", f"{parse_feed_time('_published')} AS _first"
    ).selectExpr("*", f"{null_if_year_out_of_range('_first')} AS _first_choice")
    resolved = parsed.selectExpr(
        "*", f"coalesce(_first_choice, {parse_feed_time('_updated')}) AS _chosen"
    ).selectExpr("*", f"{null_if_year_out_of_range('_chosen')} AS published_at")
    return resolved.selectExpr(
        *entries.columns,
        "published_at",
        """CASE WHEN _first_choice IS NOT NULL THEN 'published'
                WHEN published_at IS NOT NULL THEN 'updated' ELSE 'none' END AS taken_from""",
    )


def with_identity(entries: DataFrame) -> DataFrame:
    """Add the publish time, the ``source``, the ``article_id`` and the id's ``basis``."""
    source = extract_source_name("feed_url")
    return with_publish_time(entries).selectExpr(
        "*",
        f"{source} AS source",
        f"{article_id('guid', 'link', source, format_utc_timestamp('published_at'))} AS article_id",
        f"{identity_basis('guid', 'link')} AS basis",
    )


def decode_entries(entries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, message fields and a ``decoded`` success flag for each entry."""
    texts = with_identity(entries).selectExpr(
        "* EXCEPT (title, summary)",
        "coalesce(title, '') AS title",
        "coalesce(summary, '') AS content",
    )
    decoded = texts.withColumns(
        {name: decode_entities(name) for name in ("title", "content")}
    )
    field_exprs = {
        "title": strip_white_space("title"),
        "url": "coalesce(link, '')",
        "published": "published_at",
    }
    return decoded.selectExpr(
        *keep,
        *(f"{field_exprs.get(name, name)} AS {name}" for name in schemas.MESSAGE.names),
    ).selectExpr("*", f"{once('title IS NOT NULL AND content IS NOT NULL')} AS decoded")


def to_messages(entries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Convert entries to messages, preceded by the ``keep`` columns.

    ``published`` is the only nullable message field. An entry whose text cannot be decoded is
    dropped without affecting the others.
    """
    return decode_entries(entries, keep).filter("decoded").drop("decoded")

"""Feed reports: message previews, polling health and article churn."""

from pyspark.sql import DataFrame

from newsloom.functions import display
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators import feeds
from newsloom.operators.ordering import Sequences, top_k
from newsloom.settings import RetryPolicy

PREVIEW_SIZE = 15


def preview_latest_messages(entries: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the latest messages before deduplication, decoding titles only for those rows."""
    latest_entries = top_k(
        feeds.with_identity(entries),
        ["coalesce(published_at, fetched_at) DESC", "article_id", "entry_id"],
        limit,
    )
    messages = feeds.to_messages(
        latest_entries.select("pos", *entries.columns), ["pos", "entry_id"]
    )
    return messages.selectExpr(
        "pos",
        "entry_id",
        f"{display.format_timestamp_minutes('published')} AS published_text",
        "source",
        "title",
        f"{display.short_id('article_id')} AS short_id",
        "url",
    )


def health(
    feed_lists: DataFrame, responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Count listings, polls, skips, retries, entries and empty polls per feed."""
    polls = feeds.resolve_poll_outcomes(responses, policy)
    entry_counts = feeds.parse_fetched_documents(polls, responses).selectExpr(
        "feed_url", "polled_at AS fetched_at", "size(entries) AS entries"
    )
    combined = (
        feeds.listings(feed_lists)
        .select("feed_url", "list_pos")
        .unionByName(
            polls.select("feed_url", "outcome", "attempts"), allowMissingColumns=True
        )
        .unionByName(entry_counts, allowMissingColumns=True)
    )
    return combined.groupBy("feed_url").agg(
        *to_aliased_columns(
            listings="count(list_pos)",
            polls="count(outcome)",
            skipped="count_if(outcome = 'skipped')",
            retries="coalesce(sum(attempts - 1), 0)",
            entries="coalesce(sum(entries), 0)",
            barren="count_if(entries = 0)",
            last_fetched_at="max(fetched_at)",
        )
    )


def compute_feed_churn(entries: DataFrame) -> DataFrame:
    """Count articles ``added`` and ``dropped`` in each poll relative to the feed's previous poll.

    An article is retained if it last appeared in the feed's previous poll. Both lagged timestamps
    come from sliced sequences and are joined only after aggregation, so large polls cause no skew.
    """
    poll_keys = ["feed_url", "fetched_at"]
    entry_counts = (
        feeds.with_identity(entries)
        .groupBy(*poll_keys, "article_id")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    occurrences = Sequences.of(entry_counts, ["feed_url", "article_id"], ["fetched_at"])
    retained_counts = (
        occurrences.with_previous("fetched_at", "previous_at")
        .rows.groupBy(*poll_keys, "previous_at")
        .agg(*to_aliased_columns(kept="count(*)"))
    )
    poll_sizes = occurrences.rows.groupBy(*poll_keys).agg(
        *to_aliased_columns(entries="sum(n)", articles="count(*)")
    )
    polls = (
        Sequences.of(poll_sizes, ["feed_url"], ["fetched_at"])
        .with_previous("struct(fetched_at, articles)", "previous")
        .rows.selectExpr("*", "previous.fetched_at AS previous_at")
    )
    return polls.join(retained_counts, [*poll_keys, "previous_at"], "left").selectExpr(
        *poll_keys,
        "previous_at",
        "entries",
        "articles",
        "articles - coalesce(kept, 0) AS added",
        "coalesce(previous.articles, 0) - coalesce(kept, 0) AS dropped",
    )

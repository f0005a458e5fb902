"""Streaming jobs for article deduplication, change detection, sessions and scoring deadlines."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.clock import Clock, utc_now
from newsloom.functions.expressions import to_aliased_columns, time_literal
from newsloom.functions.text import fingerprint
from newsloom.functions.times import floor_time
from newsloom.operators.feeds import to_messages
from newsloom.operators.medallion import clean_deliveries, clean_headers
from newsloom.operators.messages import (
    get_first_valid_records,
    to_bronze,
    to_records,
    validate,
)
from newsloom.operators.ordering import Sequences, over
from newsloom.operators.skew import repartition_small_scan, filter_by_batch_keys
from newsloom.session import materialize
from newsloom.settings import STALE_AFTER_MIN
from newsloom.sources.store import Store
from newsloom.sources.topics import Topic
from newsloom.streaming.runner import upsert_streaming_aggregate, run_stream


def append_new_articles(
    records: DataFrame,
    store: Store,
    clock: Clock = utc_now,
    every_s: float | None = None,
) -> None:
    """Append each article's first valid record to silver, skipping articles already there.

    Records are deduplicated against silver itself, so the deduplication state never expires.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        deduped_df = materialize(
            get_first_valid_records(validate(repartition_small_scan(batch_df)))
        )
        existing_df = filter_by_batch_keys(
            store.silver.history(), deduped_df, ["article_id"]
        )
        new_df = deduped_df.join(existing_df, "article_id", "left_anti")
        store.silver.append(clean_deliveries(to_bronze(new_df, clock())), label)

    run_stream(records, process_batch, store.position("new_articles"), every_s)


class FeedChanges:
    """A producer that publishes only entries that are new to their feed or have been edited."""

    _PAIR = ("feed_url", "article_id")
    _ORDER = ("fetched_at", "entry_id")
    _SCHEMA = schemas.build_schema(
        schemas.MESSAGE,
        entry_id=schemas.LONG,
        feed_url=schemas.STRING,
        change_type=schemas.STRING,
        text=schemas.BINARY,
    )

    def __init__(self, store: Store) -> None:
        self._changes = store.table("feed_changes", self._SCHEMA)
        self._position = store.position("feed_changes")

    def run(
        self, entries: DataFrame, topic: Topic, every_s: float | None = None
    ) -> None:
        """Consume a stream of parsed entries, which must arrive in fetch order."""
        run_stream(entries, partial(self._handle, topic), self._position, every_s)

    def changes(self) -> DataFrame:
        """Return all published messages with their ``change_type``."""
        return self._changes.read().drop("text")

    def _handle(self, topic: Topic, entries: DataFrame, label: str) -> None:
        messages_df = materialize(
            to_messages(entries, ["entry_id", "feed_url"]).selectExpr(
                "*", f"concat({fingerprint('title')}, {fingerprint('content')}) AS text"
            )
        )
        # The last fingerprint published for a (feed, article) key is also the last one seen.
        # It sorts before the key's new rows and serves as the baseline for change detection.
        sort_key = f"struct({', '.join(self._ORDER)})"
        last_published_df = (
            filter_by_batch_keys(self._changes.read(), messages_df, self._PAIR)
            .groupBy(*self._PAIR)
            .agg(*to_aliased_columns(text=f"max_by(text, {sort_key})"))
        )
        fingerprints_df = last_published_df.unionByName(
            messages_df.select(*self._PAIR, *self._ORDER, "text"),
            allowMissingColumns=True,
        )
        sequences = Sequences.of(fingerprints_df, self._PAIR, self._ORDER)
        changed_df = (
            sequences.with_previous("text", "previous")
            .rows.filter("entry_id IS NOT NULL AND text IS DISTINCT FROM previous")
            .selectExpr(
                "entry_id", "IF(previous IS NULL, 'new', 'edited') AS change_type"
            )
        )
        # Write before publishing, so a crash before the batch commits resends the same messages.
        stored_df = self._changes.append(
            messages_df.join(changed_df, "entry_id"), label
        )
        topic.publish(to_records(stored_df, self._ORDER), self._ORDER)


class ArticleSessionizer:
    """Measures time on the feeds by sessionizing deliveries at most ``gap_min`` minutes apart.

    Deliveries in the same tumbling window of that length always share a session. The state
    therefore holds one row per article and window regardless of delivery count, and a late row
    that merges two sessions adds at most one window.
    """

    _SCHEMA = schemas.build_schema(
        article_id=schemas.STRING,
        period=schemas.TIMESTAMP,
        first_seen=schemas.TIMESTAMP,
        last_seen=schemas.TIMESTAMP,
        deliveries=schemas.LONG,
    )

    def __init__(self, store: Store, gap_min: int = STALE_AFTER_MIN) -> None:
        self._periods = store.table("presence", self._SCHEMA, ["article_id", "period"])
        self._position = store.position("presence")
        self._gap_s = gap_min * 60

    def run(self, bronze: DataFrame, every_s: float | None = None) -> None:
        """Consume a stream of bronze rows, which may arrive out of order."""
        event_time = "coalesce(fetched_at, ingested_at)"
        periods_df = (
            clean_headers(bronze)
            .groupBy(
                "article_id",
                *to_aliased_columns(period=floor_time(event_time, self._gap_s)),
            )
            .agg(
                *to_aliased_columns(
                    first_seen=f"min({event_time})",
                    last_seen=f"max({event_time})",
                    deliveries="count(*)",
                )
            )
        )
        upsert_streaming_aggregate(periods_df, self._periods, self._position, every_s)

    def sessions(self) -> DataFrame:
        """Return one row per article and session, including open sessions."""
        window = over(["article_id"], ["period"])
        within_gap = (
            f"first_seen <= lag(last_seen) {window} + INTERVAL {self._gap_s} SECONDS"
        )
        flagged_df = self._periods.read().selectExpr(
            "*", f"IF({within_gap}, 0, 1) AS starts"
        )
        sessionized_df = flagged_df.selectExpr("*", f"sum(starts) {window} AS session")
        sessions_df = sessionized_df.groupBy("article_id", "session").agg(
            *to_aliased_columns(
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                deliveries="sum(deliveries)",
            )
        )
        return sessions_df.drop("session")


class ScoringDeadlineMonitor:
    """Matches arrivals with enrichments to find articles that missed the scoring deadline."""

    _SCHEMA = schemas.build_schema(
        article_id=schemas.STRING,
        arrived_at=schemas.TIMESTAMP,
        processed_at=schemas.TIMESTAMP,
    )

    def __init__(self, store: Store) -> None:
        self._times = store.table("scoring_times", self._SCHEMA, ["article_id"])
        self._position = store.position("scoring_times")

    def run(
        self, bronze: DataFrame, enrichments: DataFrame, every_s: float | None = None
    ) -> None:
        """Consume both streams; either may lag behind the other.

        Aggregating their union keeps one state row per article, whereas a stream-stream join
        would buffer every delivery.
        """
        arrivals_df = bronze.selectExpr("article_id", "ingested_at AS arrived_at")
        scored_df = enrichments.select("article_id", "processed_at")
        events_df = arrivals_df.unionByName(scored_df, allowMissingColumns=True)
        earliest_times_df = events_df.groupBy("article_id").agg(
            *to_aliased_columns(
                arrived_at="min(arrived_at)", processed_at="min(processed_at)"
            )
        )
        upsert_streaming_aggregate(
            earliest_times_df, self._times, self._position, every_s
        )

    def overdue(self, now: datetime, deadline_min: int = STALE_AFTER_MIN) -> DataFrame:
        """Return articles due by ``now`` that were scored late or are still unscored."""
        due_at = f"arrived_at + INTERVAL {deadline_min} MINUTES AS due_at"
        times_df = self._times.read().selectExpr(
            "article_id", "arrived_at", due_at, "processed_at"
        )
        return times_df.filter(
            f"due_at <= {time_literal(now)} AND (processed_at IS NULL OR processed_at > due_at)"
        )

"""Streaming metrics for the raw topic. Records may arrive out of order or arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns
from newsloom.functions.times import floor_time
from newsloom.operators.messages import validate
from newsloom.operators.skew import filter_by_batch_keys
from newsloom.session import materialize
from newsloom.settings import STALE_AFTER_MIN
from newsloom.sources.store import Store
from newsloom.streaming.runner import upsert_streaming_aggregate, run_stream


class SourceVolume:
    """Counts messages, exact distinct articles and late messages per source and fetch hour."""

    _GROUP = ("source", "hour_start")
    _COUNTERS = ("messages", "articles", "late")
    _COUNTS = schemas.build_schema(
        source=schemas.STRING,
        hour_start=schemas.TIMESTAMP,
        messages=schemas.LONG,
        articles=schemas.LONG,
        late=schemas.LONG,
    )
    _INCREMENTS = schemas.build_schema(_COUNTS, article_id=schemas.STRING)

    def __init__(self, store: Store, late_after_min: int = STALE_AFTER_MIN) -> None:
        self._increments = store.table("source_sightings", self._INCREMENTS)
        self._counts = store.table("source_volume", self._COUNTS, self._GROUP)
        self._position = store.position("source_volume")
        self._late_after_min = late_after_min

    def run(self, records: DataFrame, every_s: float | None = None) -> None:
        """Consume a stream of topic records."""
        event_time = "coalesce(fetched_at, appended_at)"
        messages_df = (
            validate(records)
            .filter("valid")
            .selectExpr(
                "source",
                f"{floor_time(event_time, 3600)} AS hour_start",
                "article_id",
                f"appended_at > {event_time} + INTERVAL {self._late_after_min} MINUTES AS is_late",
            )
        )
        run_stream(messages_df, self._handle, self._position, every_s)

    def counts(self) -> DataFrame:
        """Return the counts as of the last batch."""
        return self._counts.read()

    def _handle(self, messages: DataFrame, label: str) -> None:
        key_cols = [*self._GROUP, "article_id"]
        batch_counts_df = materialize(
            messages.groupBy(*key_cols).agg(
                *to_aliased_columns(messages="count(*)", late="count_if(is_late)")
            )
        )
        first_seen_df = self._increments.read().filter("articles = 1")
        counted_df = filter_by_batch_keys(
            first_seen_df, batch_counts_df, key_cols
        ).selectExpr(*key_cols, "0 AS articles")
        increments_df = self._increments.append(
            batch_counts_df.join(counted_df, key_cols, "left").fillna({"articles": 1}),
            label,
        ).drop("article_id")

        current_df = filter_by_batch_keys(
            self._counts.read(), increments_df, self._GROUP
        )
        sums = to_aliased_columns(**{name: f"sum({name})" for name in self._COUNTERS})
        self._counts.upsert(
            current_df.union(increments_df).groupBy(*self._GROUP).agg(*sums), label
        )


class DeadLetterRate:
    """Tracks the fraction of invalid records over a sliding window to detect faulty producers."""

    _SCHEMA = schemas.build_schema(
        window_start=schemas.TIMESTAMP, records=schemas.LONG, invalid=schemas.LONG
    )

    def __init__(
        self, store: Store, length: str = "15 minutes", slide: str = "5 minutes"
    ) -> None:
        self._windows = store.table("dead_letter_rate", self._SCHEMA, ["window_start"])
        self._position = store.position("dead_letter_rate")
        self._window = F.window("appended_at", length, slide)

    def run(self, records: DataFrame, every_s: float | None = None) -> None:
        """Consume a stream of topic records."""
        counts_df = (
            validate(records)
            .groupBy(self._window)
            .agg(*to_aliased_columns(records="count(*)", invalid="count_if(NOT valid)"))
            .selectExpr("window.start AS window_start", "records", "invalid")
        )
        upsert_streaming_aggregate(counts_df, self._windows, self._position, every_s)

    def rates(self) -> DataFrame:
        """Return the invalid record rate for each non-empty window, including open windows."""
        return self._windows.read().selectExpr(
            "*", "invalid / records AS invalid_share"
        )

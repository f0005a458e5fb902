"""Streaming jobs over enrichment updates: alert notifications and live chart statistics."""

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators.enrichments import (
    accepted_writes,
    is_alert,
    get_latest_valid_writes,
)
from newsloom.operators.skew import filter_by_batch_keys
from newsloom.settings import ALERT_THRESHOLD
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream


class AlertNotifier:
    """Emits one notification per article, on the first write that meets the alert threshold."""

    _WRITE = ("write_id", "importance", "summary", "processed_at")
    _SCHEMA = schemas.build_schema(
        article_id=schemas.STRING,
        write_id=schemas.LONG,
        importance=schemas.INT,
        summary=schemas.STRING,
        processed_at=schemas.TIMESTAMP,
        title=schemas.STRING,
        url=schemas.STRING,
    )

    def __init__(self, store: Store, threshold: int = ALERT_THRESHOLD) -> None:
        self._store = store
        self._alerts = store.table("alerts", self._SCHEMA)
        self._is_alert = is_alert(threshold=threshold)

    def run(self, writes_df: DataFrame, every_s: float | None = None) -> None:
        """Consume a stream of enrichment writes, which must arrive in ``write_id`` order."""
        alerts_df = (
            accepted_writes(writes_df)
            .filter(self._is_alert)
            .select("article_id", *self._WRITE)
        )
        run_stream(alerts_df, self._handle, self._store.position("alerts"), every_s)

    def notifications(self) -> DataFrame:
        """Return all notifications emitted so far."""
        return self._alerts.read()

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        first_alerts_df = batch_df.groupBy("article_id").agg(
            *to_aliased_columns(
                **{name: f"min_by({name}, write_id)" for name in self._WRITE}
            )
        )
        # Stored enrichments that meet the threshold already triggered a notification when written.
        alerted_ids_df = (
            self._store.enrichments.read().filter(self._is_alert).select("article_id")
        )
        alerted_ids_df = alerted_ids_df.union(self._alerts.read().select("article_id"))
        notified_df = filter_by_batch_keys(alerted_ids_df, batch_df, ["article_id"])
        articles_df = self._store.silver.read().select("article_id", "title", "url")
        new_alerts_df = first_alerts_df.join(
            notified_df, "article_id", "left_anti"
        ).join(articles_df, "article_id")
        self._alerts.append(new_alerts_df, label)


class EnrichmentStats:
    """Maintains article counts by category and importance, seeded from the stored enrichments.

    Each write retracts the contribution of the row it replaces. The initial rows are snapshotted
    on first use, so later changes to the enrichment table do not affect the counts.
    """

    _GROUP = ("category", "importance")
    _SCORES = schemas.build_schema(
        article_id=schemas.STRING,
        write_id=schemas.LONG,
        category=schemas.STRING,
        importance=schemas.INT,
        replaced=schemas.build_schema(
            write_id=schemas.LONG, category=schemas.STRING, importance=schemas.INT
        ),
    )
    _STATS = schemas.build_schema(
        category=schemas.STRING,
        importance=schemas.INT,
        articles=schemas.LONG,
        updated=schemas.LONG,
    )

    def __init__(self, store: Store) -> None:
        self._store = store
        self._scores = store.table("counted_scores", self._SCORES, ["article_id"])
        self._stats = store.table("enrichment_stats", self._STATS, self._GROUP)

    def run(self, writes_df: DataFrame, every_s: float | None = None) -> None:
        """Consume a stream of enrichment writes, which may arrive out of order."""
        self._start()
        run_stream(
            writes_df, self._handle, self._store.position("enrichment_stats"), every_s
        )

    def stats(self) -> DataFrame:
        """Return the counts as of the last batch; ``updated`` counts rows from the stream."""
        self._start()
        return self._stats.read().filter("articles > 0")

    def _start(self) -> None:
        if not self._stats.exists():
            initial_df = self._store.enrichments.read()
            self._count(
                initial_df.selectExpr("*", "NULL AS write_id", "NULL AS replaced"),
                "start",
            )

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        current_df = filter_by_batch_keys(
            self._scores.read(), batch_df, ["article_id"]
        ).selectExpr("article_id", "struct(write_id, category, importance) AS replaced")
        latest_writes_df = get_latest_valid_writes(batch_df).join(
            current_df, "article_id", "left"
        )
        self._count(
            latest_writes_df.filter("coalesce(write_id > replaced.write_id, true)"),
            label,
        )

    def _count(self, scores_df: DataFrame, label: str) -> None:
        # Each score is stored with the one it replaced, so a replay produces the same deltas.
        deltas_df = self._scores.upsert(scores_df, label).selectExpr(
            """inline(array_compact(array(
                struct(category, importance, 1L AS articles, nvl2(write_id, 1L, 0L) AS updated),
                nvl2(replaced, struct(replaced.category, replaced.importance, -1L AS articles,
                                      nvl2(replaced.write_id, -1L, 0L) AS updated), NULL))))"""
        )
        groups = self._stats.read().union(deltas_df).groupBy(*self._GROUP)
        self._stats.upsert(
            groups.agg(
                *to_aliased_columns(articles="sum(articles)", updated="sum(updated)")
            ),
            label,
        )

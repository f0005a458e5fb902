"""Enrichment queries: the queue, the budget, failover and the enrichment table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import operations, providers
from newsloom.clock import time_range
from newsloom.operators import backlog, enrichments
from newsloom.operators.failover import (
    OUTCOME_COLUMNS,
    Failover,
    Provider,
    stop_at_quota,
)
from newsloom.plans import enrichment as stage
from newsloom.queries.export import (
    FALLBACK_MODEL,
    PRIMARY_MODEL,
    UNTHROTTLED_ALLOWANCE,
    Export,
)
from newsloom.settings import EnrichmentLimits
from newsloom.sources.dataset import AS_OF, read_table
from newsloom.sources.providers import configured_providers


def _load_classified_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichments.classify_calls(read_table(spark, data_dir, "model_replies"))


def unenriched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unenriched article with its position in the work queue."""
    pending = Export(spark, data_dir).backlog()
    return backlog.with_queue_position(
        pending.select(
            "article_id", "title", "source", "url", "published", "content_clean"
        )
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles pending enrichment."""
    export = Export(spark, data_dir)
    return operations.count_backlog(export.silver(), export.enrichments())


def daily_budget(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return today's remaining model budget and the maximum size of the next batch."""
    return backlog.budget(Export(spark, data_dir).runs(), EnrichmentLimits(), now)


def pending_batch(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the newest unenriched articles within the cycle cap and the daily budget."""
    export = Export(spark, data_dir)
    return backlog.select_next_batch(
        export.backlog(), export.runs(), EnrichmentLimits(), now
    )


def enrich_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model prompt for every article in the backlog."""
    return backlog.build_prompts(Export(spark, data_dir).backlog())


def enrichment_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded call as ``ok``, ``invalid``, ``quota`` or ``error``."""
    return _load_classified_calls(spark, data_dir).drop("latency_ms", "result")


def enrich_failover(
    spark: SparkSession, data_dir: str, models: Sequence[Provider] | None = None
) -> DataFrame:
    """Score every backlog article, failing over between providers in order."""
    export = Export(spark, data_dir)
    outcomes = export.failover(models).score(export.backlog())
    return enrichments.with_keywords_joined(
        outcomes.selectExpr("article_id", "status", "attempts", "model", "result.*")
    )


def enrich_quota_stop(
    spark: SparkSession, data_dir: str, batch_size: int = EnrichmentLimits.cycle_cap
) -> DataFrame:
    """Score the whole queue in batches, stopping each batch once every provider is out of quota."""
    export = Export(spark, data_dir)
    outcomes = export.failover().score(export.backlog())
    queue = backlog.with_queue_position(
        outcomes.select("article_id", "published", *OUTCOME_COLUMNS)
    )
    batches = queue.selectExpr(
        "*",
        f"(queue_pos - 1) DIV {batch_size} + 1 AS batch_no",
        f"CAST((queue_pos - 1) % {batch_size} + 1 AS INT) AS batch_pos",
    )
    return stop_at_quota(batches, ["batch_no"], "batch_pos").selectExpr(
        "article_id",
        "batch_no",
        "batch_pos",
        "status",
        "attempts",
        "model",
        "result.importance",
    )


def enrichment_stage(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[Provider] | None = None,
    allowance: EnrichmentLimits = UNTHROTTLED_ALLOWANCE,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run the enrichment stage once within the budget and return the full enrichment table."""
    export = Export(spark, data_dir)
    store = export.store("silver", "enrichments", "runs")
    stage.enrich(store, export.failover(models), allowance, now)
    return enrichments.with_keywords_joined(store.enrichments.read())


def enrich_live_model(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[Provider] | None = None,
    allowance: EnrichmentLimits = EnrichmentLimits(),
    now: datetime = AS_OF,
) -> DataFrame:
    """Score the next batch with hosted models, within the rate limit and the budget.

    ``models`` defaults to those in the session config; raises ``ValueError`` if there are none.
    Returns each selected article's ``status`` and ``attempts``, and its result or last ``error``.
    """
    failover = Failover(configured_providers(spark) if models is None else models)
    store = Export(spark, data_dir).store("silver", "enrichments", "runs")
    _, outcomes = stage.enrich_with_outcomes(store, failover, allowance, now)
    return enrichments.with_keywords_joined(
        outcomes.selectExpr("* EXCEPT (result)", "result.*")
    )


def backlog_drain(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, hours: float = 26
) -> DataFrame:
    """Drain the backlog in five-minute cycles over ``hours``, within the cycle cap and budget."""
    export = Export(spark, data_dir)
    store = export.store("silver", "enrichments", "runs")
    cycle_times = time_range(now, now + timedelta(hours=hours))
    return stage.drain_backlog(
        store, export.failover(), UNTHROTTLED_ALLOWANCE, cycle_times
    ).selectExpr(
        "run_at", "batch_pos", "article_id", "status", "attempts", "result.importance"
    )


def enrich_backfill(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Score the whole backlog with no budget limit, retrying until a pass makes no progress."""
    export = Export(spark, data_dir)
    outcomes = stage.backfill(
        export.store("silver", "enrichments"), export.failover(), lambda: now
    )
    return outcomes.selectExpr(
        "article_id",
        "IF(status = 'enriched', pass_no, NULL) AS enriched_in",
        "calls",
        "model",
        "result.importance",
        "result.category",
    )


def enrichment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each article's latest valid pending update and return the full enrichment table."""
    export = Export(spark, data_dir)
    store = export.store("enrichments")
    stage.upsert_enrichments(store, export.table("ai_updates"))
    return enrichments.with_keywords_joined(store.enrichments.read())


def rejected_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending updates that an upsert would reject, with their invalid fields."""
    rejected = enrichments.rejected_writes(read_table(spark, data_dir, "ai_updates"))
    return rejected.select("write_id", "article_id", "model", "bad_fields")


def rescoring_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the enrichments that updates insert or replace, and the alerts they raise or clear."""
    export = Export(spark, data_dir)
    return enrichments.changes(export.enrichments(), export.table("ai_updates"))


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers by valid responses, schema failures, quota errors and latency."""
    return providers.compute_model_reliability(_load_classified_calls(spark, data_dir))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the fallback model agrees with the primary, to assess failover impact."""
    return providers.compute_model_agreement(
        _load_classified_calls(spark, data_dir), PRIMARY_MODEL, FALLBACK_MODEL
    )

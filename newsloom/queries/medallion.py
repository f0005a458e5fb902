"""Queries that build, validate and audit the bronze, silver and gold layers."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import deliveries
from newsloom.functions.expressions import to_aliased_columns, time_literal
from newsloom.operators.medallion import (
    clean_deliveries,
    clean_headers,
    to_gold,
    to_silver,
)
from newsloom.operators.quality import check_layers
from newsloom.plans import refresh
from newsloom.queries.export import Export

log = logging.getLogger(__name__)

_BACKFILL_START = time_literal(datetime(2026, 6, 15, tzinfo=UTC))
_BACKFILL_END = time_literal(datetime(2026, 6, 22, tzinfo=UTC))

# Load predicates in arrival order. The middle week arrives last, as a late backfill.
LOAD_FILTERS = (
    f"ingested_at < {_BACKFILL_START}",
    f"ingested_at >= {_BACKFILL_END}",
    f"ingested_at >= {_BACKFILL_START} AND ingested_at < {_BACKFILL_END}",
)


def silver_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries, typed and cleaned, before deduplication."""
    return clean_deliveries(Export(spark, data_dir).to_parse("bronze_news"))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver from all of bronze, keeping each article's earliest delivery."""
    return refresh.rebuild_silver(Export(spark, data_dir).store("bronze")).drop(
        "kafka_offset"
    )


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's length, reading time and publication hour without persisting them."""
    return Export(spark, data_dir).gold()


def medallion_refresh(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild silver and gold, run data quality checks and return gold.

    A failed check is logged as a refresh failure, or raised if ``strict`` is set.
    """
    store = Export(spark, data_dir).store("bronze")
    try:
        refresh.rebuild(store)
    except refresh.CheckViolation as error:
        if strict:
            raise
        log.error("the refresh failed its checks: %s", error)
    return store.gold.read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, load_filters: Sequence[str] = LOAD_FILTERS
) -> DataFrame:
    """Merge bronze loads into silver out of order, repeating the last to verify idempotency.

    Each predicate in ``load_filters`` selects one load. Returns silver with ``inserted_by`` (the
    load that inserted the article) and ``replaced`` (whether a later load replaced it).
    """
    export = Export(spark, data_dir)
    bronze = export.bronze()
    silver = export.store().silver
    for load_filter in load_filters:
        refresh.merge_load(bronze.filter(load_filter), silver)
    if not refresh.merge_load(bronze.filter(load_filters[-1]), silver).isEmpty():
        raise RuntimeError("merging a load for the second time changed silver")

    versions = silver.history().groupBy("article_id")
    lineage = versions.agg(
        *to_aliased_columns(inserted_by="min(write_no)", replaced="count(*) > 1")
    )
    return silver.read().drop("kafka_offset").join(lineage, "article_id")


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run uniqueness and not-null checks on deliveries, silver and gold."""
    bronze = Export(spark, data_dir).bronze()
    silver = to_silver(bronze)
    return check_layers(
        {"deliveries": clean_headers(bronze), "silver": silver, "gold": to_gold(silver)}
    )


def bronze_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total deliveries and distinct offsets, articles and batches."""
    return deliveries.counts(Export(spark, data_dir).bronze())


def new_articles_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, redelivered offsets and new articles per ingested batch."""
    return deliveries.batches(Export(spark, data_dir).bronze())


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each article with its validity interval."""
    return deliveries.build_revision_history(
        Export(spark, data_dir).to_parse("bronze_news")
    )


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by different links or sources, which may have merged distinct articles."""
    return deliveries.find_id_collisions(
        Export(spark, data_dir).to_parse("bronze_news")
    )


def stale_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles edited by the publisher after enrichment, as candidates for re-scoring."""
    export = Export(spark, data_dir)
    return deliveries.stale_enrichments(export.bronze(), export.enrichments())

"""Queries for reader-facing pages: alerts, latest articles, search and statistics."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import pages
from newsloom.queries.export import Export
from newsloom.settings import ALERT_THRESHOLD


def alerts_feed(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the 50 most recently scored articles that meet the importance threshold."""
    export = Export(spark, data_dir)
    return pages.alerts(export.silver(), export.enrichments(), threshold)


def alert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts with display fields for a page or notification."""
    export = Export(spark, data_dir)
    return pages.alert_cards(export.silver(), export.enrichments())


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently published articles with their reading time."""
    return pages.latest(Export(spark, data_dir).gold())


def article_search(spark: SparkSession, data_dir: str, term: str = "CAFÉ") -> DataFrame:
    """Return the latest 100 articles whose title or text contains ``term``, with their scores."""
    export = Export(spark, data_dir)
    return pages.search_articles(export.silver(), export.enrichments(), term)


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 matches for each saved search."""
    export = Export(spark, data_dir)
    return pages.run_saved_searches(
        export.silver(), export.enrichments(), export.table("search_terms")
    )


def enriched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrichment with its article's title, link, source and publish time."""
    export = Export(spark, data_dir)
    return pages.get_enriched_articles(export.silver(), export.enrichments())


def articles_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles, with importance and category for those that are enriched."""
    export = Export(spark, data_dir)
    return pages.build_article_catalog(export.silver(), export.enrichments())


def statistics_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals and the data for all four charts on the statistics page."""
    export = Export(spark, data_dir)
    return pages.statistics(export.gold(), export.enrichments())


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article, enrichment and alert counts in one row, without reading article text."""
    export = Export(spark, data_dir)
    return pages.compute_totals(export.silver(), export.enrichments())


def articles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by source."""
    return pages.chart(Export(spark, data_dir).silver(), "source")


def articles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by UTC publication hour, excluding those without a publish time."""
    return pages.chart(Export(spark, data_dir).gold(), "publish_hour").dropna()


def articles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrichments by category."""
    return pages.chart(Export(spark, data_dir).enrichments(), "category")


def importance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrichments by importance score."""
    return pages.chart(Export(spark, data_dir).enrichments(), "importance")

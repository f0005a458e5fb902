"""Editorial queries: coverage, story clusters, source influence and approximate delivery metrics."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import coverage, sketches, stories
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators import bloom
from newsloom.operators.medallion import to_silver
from newsloom.operators.messages import validate
from newsloom.queries.export import Export


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, duplication, length, enrichment and alert metrics per source."""
    export = Export(spark, data_dir)
    articles = to_silver(export.bronze(), keep=["deliveries"])
    return coverage.compute_source_metrics(articles, export.enrichments())


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage by day, source and category, with all subtotals for drill-down."""
    export = Export(spark, data_dir)
    return coverage.build_coverage_cube(export.silver(), export.enrichments())


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alerts by importance per day and category."""
    export = Export(spark, data_dir)
    return coverage.daily_digest(export.silver(), export.enrichments())


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten keywords with the largest day-over-day increase."""
    return coverage.keyword_trends(Export(spark, data_dir).enrichments())


def article_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of articles republished under new GUIDs, with each group's enrichment usage."""
    export = Export(spark, data_dir)
    return stories.find_alias_groups(export.bronze(), export.enrichments())


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enriched articles into stories, so that readers get one alert per story."""
    export = Export(spark, data_dir)
    return stories.cluster_stories(export.silver(), export.enrichments())


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how widely others republish the articles they delivered first."""
    return stories.rank_sources_by_influence(Export(spark, data_dir).bronze())


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily sketches and use them to estimate distinct articles over any date range."""
    export = Export(spark, data_dir)
    table = export.store().table(
        "daily_sketches", sketches.DAILY_SKETCH_SCHEMA, ["ingest_day"]
    )
    return sketches.estimate_distinct_articles(
        table.replace(sketches.daily_sketches(export.bronze()))
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the fetch-to-ingestion lag per source."""
    return sketches.compute_ingest_lag(Export(spark, data_dir).bronze())


def approx_hot_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter article ids in bronze, such as constant GUIDs, using bounded memory."""
    return sketches.find_frequent_articles(Export(spark, data_dir).bronze())


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of ingested ids and test each pending id in the topic against it."""
    export = Export(spark, data_dir)
    table = export.store().table("seen_filter", bloom.FILTER)
    seen_filter = table.replace(bloom.build_filter(export.bronze(), "article_id"))
    messages = validate(export.to_parse("raw_topic")).filter("valid")
    pending_ids = messages.groupBy("article_id").agg(
        *to_aliased_columns(messages="count(*)")
    )
    return bloom.with_membership(pending_ids, "article_id", seen_filter, "maybe_seen")

"""News coverage reports by source, category and keyword."""

from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns
from newsloom.functions.text import normalize_keywords, reading_minutes, word_count
from newsloom.functions.times import utc_date
from newsloom.operators.enrichments import is_alert, with_scores
from newsloom.operators.ordering import top_k_per_group


def compute_source_metrics(articles: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Aggregate article volume, delivery counts, article length and alerts per source.

    ``articles`` is the silver table with a per-article ``deliveries`` count.
    """
    return (
        articles.selectExpr("*", f"{word_count('content_clean')} AS words")
        .transform(with_scores, enrichments)
        .groupBy("source")
        .agg(
            *to_aliased_columns(
                articles="count(*)",
                undated="count_if(published IS NULL)",
                deliveries="sum(deliveries)",
                avg_words="avg(words)",
                enriched="count(importance)",
                alerts=f"count_if({is_alert()})",
                avg_importance="avg(importance)",
                last_published="max(published)",
            )
        )
    )


def build_coverage_cube(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Build a cube of article counts, alerts and reading time by day, source and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for day, 2 for source and 1 for
    category. Rows are pre-aggregated at the finest grain to avoid expanding each article 8 times.
    """
    dimensions = ("ingest_day", "source", "category")
    articles = silver.selectExpr(
        "article_id",
        f"{utc_date('ingested_at')} AS ingest_day",
        "source",
        f"{reading_minutes(word_count('content_clean'))} AS minutes",
    )
    pre_aggregated = (
        with_scores(articles, enrichments)
        .groupBy(*dimensions)
        .agg(
            *to_aliased_columns(
                articles="count(*)",
                alerts=f"count_if({is_alert()})",
                minutes="sum(minutes)",
                scored="count(importance)",
                points="sum(importance)",
            )
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        *to_aliased_columns(
            articles="sum(articles)",
            alerts="sum(alerts)",
            reading_minutes="sum(minutes)",
            avg_importance="try_divide(sum(points), sum(scored))",
            rolled_up="CAST(grouping_id() AS INT)",
        )
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def daily_digest(
    silver: DataFrame, enrichments: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top alerts by importance per day and category, with the total ``alerts`` count."""
    group_cols = ["digest_day", "category"]
    day_expr = utc_date("processed_at")
    alert_enrichments = enrichments.filter(is_alert()).selectExpr(
        "article_id", "category", "importance", "summary", f"{day_expr} AS digest_day"
    )
    articles = silver.select("article_id", "title", "source", "published")
    alerts = alert_enrichments.join(articles, "article_id")
    top_alerts = top_k_per_group(
        alerts, group_cols, ["importance DESC", "published DESC", "article_id"], limit
    )
    alert_counts = alerts.groupBy(*group_cols).agg(
        *to_aliased_columns(alerts="count(*)")
    )
    return top_alerts.join(alert_counts, group_cols).select(
        *group_cols,
        "pos",
        "article_id",
        "title",
        "source",
        "importance",
        "summary",
        "alerts",
    )


def keyword_trends(enrichments: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top keywords by increase in mentions over the previous calendar day."""
    mentions = enrichments.selectExpr(
        f"{utc_date('processed_at')} AS trend_day",
        f"explode({normalize_keywords('keywords')}) AS keyword",
    )
    daily_counts = mentions.groupBy("trend_day", "keyword").agg(
        *to_aliased_columns(articles="count(*)")
    )
    prev_day_window = "OVER (PARTITION BY keyword ORDER BY trend_day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    compared = daily_counts.selectExpr(
        "*", f"coalesce(max(articles) {prev_day_window}, 0) AS previous"
    )
    trending = compared.selectExpr("*", "articles - previous AS rise").filter(
        "rise > 0"
    )
    top_keywords = top_k_per_group(
        trending, ["trend_day"], ["rise DESC", "articles DESC", "keyword"], limit
    )
    return top_keywords.select(
        "trend_day", "pos", "keyword", "articles", "previous", "rise"
    )

"""Queries for the user-facing pages: alerts, latest, search and statistics."""

from pyspark.sql import DataFrame

from newsloom.functions import display
from newsloom.functions.expressions import to_aliased_columns, struct
from newsloom.operators import search
from newsloom.operators.backlog import NEWEST_FIRST
from newsloom.operators.enrichments import is_alert, with_keywords_joined, with_scores
from newsloom.operators.ordering import (
    compute_top_k_with_filter,
    top_k,
    top_k_per_group,
)
from newsloom.settings import ALERT_THRESHOLD

ALERTS_PAGE_SIZE = 50
ARTICLES_PAGE_SIZE = 100

# Article columns displayed in listings.
HEADLINE_COLUMNS = ("title", "url", "source", "published")


def get_enriched_articles(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Inner join enrichments with their articles' headline columns."""
    headlines = silver.select("article_id", *HEADLINE_COLUMNS)
    return headlines.join(with_keywords_joined(enrichments), "article_id")


def build_article_catalog(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Return all articles, with importance and category for those that are enriched."""
    articles = silver.select("article_id", "published", "title", "source", "url")
    return with_scores(articles, enrichments)


def alerts(
    silver: DataFrame,
    enrichments: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    limit: int = ALERTS_PAGE_SIZE,
) -> DataFrame:
    """Return the most recently scored articles that meet the alert threshold.

    Ranking uses only ids and scores; text columns are fetched just for the selected rows.
    """
    alert_enrichments = enrichments.filter(is_alert(threshold=threshold))
    matched = alert_enrichments.join(
        silver.select("article_id"), "article_id", "left_semi"
    )
    order_by = ["processed_at DESC", "importance DESC", "article_id"]
    page, page_filter = compute_top_k_with_filter(
        matched, order_by, limit, "article_id"
    )
    enrichment_cols = (
        "importance",
        "category",
        "sentiment",
        "summary",
        "reason",
        "keywords",
    )
    return get_enriched_articles(silver.filter(page_filter), page).selectExpr(
        "pos", "article_id", *enrichment_cols, "processed_at", *HEADLINE_COLUMNS
    )


def alert_cards(
    silver: DataFrame, enrichments: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return all alerts formatted for display on a page or in a notification."""
    return silver.join(
        enrichments.filter(is_alert(threshold=threshold)), "article_id"
    ).select(
        "article_id",
        *to_aliased_columns(
            short_id=display.short_id("article_id"),
            headline=display.format_markdown_link("title", "url"),
            published_text=display.format_timestamp_minutes("published"),
            score_text="concat('importance ', importance, '/10')",
            sentiment_icon=display.sentiment_icon("sentiment"),
            keywords_text=display.format_keywords("keywords"),
        ),
    )


def latest(gold: DataFrame, limit: int = ARTICLES_PAGE_SIZE) -> DataFrame:
    """Return the most recently published articles with their reading time."""
    articles = gold.selectExpr(
        "article_id",
        "published",
        "title",
        "source_domain AS source",
        "reading_time_min AS min_read",
        "url",
    )
    return top_k(articles, NEWEST_FIRST, limit)


def search_articles(
    silver: DataFrame,
    enrichments: DataFrame,
    term: str | None,
    limit: int = ARTICLES_PAGE_SIZE,
) -> DataFrame:
    """Return the latest articles matching a search term, with scores where available."""
    matches = search.filter_by_term(
        silver, term, ["article_id", "published", "title", "source", "url"]
    )
    page, page_filter = compute_top_k_with_filter(
        matches, NEWEST_FIRST, limit, "article_id"
    )
    scored = with_scores(page, enrichments.filter(page_filter))
    return scored.selectExpr(*page.columns, "importance", "category")


def run_saved_searches(
    silver: DataFrame,
    enrichments: DataFrame,
    searches: DataFrame,
    limit: int = ARTICLES_PAGE_SIZE,
) -> DataFrame:
    """Return a page of results for each saved search. Terms are deduplicated before matching."""
    search_terms = searches.filter("term != ''").selectExpr(
        "term_id", "lower(term) AS term"
    )
    matches = search.match_terms(
        silver,
        search_terms.select("term").distinct(),
        ["article_id", "published", "title"],
    )
    pages = top_k_per_group(matches, ["term"], NEWEST_FIRST, limit)
    return (
        with_scores(pages, enrichments)
        .join(search_terms, "term")
        .select(
            "term_id",
            "pos",
            "article_id",
            "published",
            "title",
            "importance",
            "category",
        )
    )


def statistics(
    gold: DataFrame, enrichments: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute all statistics page charts as ``(chart, label, articles)`` in one scan per table."""

    def unpivot_labels(
        df: DataFrame, weight: int, *chart_labels: tuple[str, str]
    ) -> DataFrame:
        structs = ", ".join(
            struct(chart=f"'{chart}'", label=f"CAST({label} AS STRING)")
            for chart, label in chart_labels
        )
        return df.selectExpr(f"inline(array({structs}))", f"{weight}L AS weight")

    article_labels = unpivot_labels(
        gold,
        1,
        ("total", "'articles'"),
        ("source", "source_domain"),
        ("hour", "publish_hour"),
    )
    enrichment_labels = unpivot_labels(
        enrichments,
        1,
        ("total", "'enriched'"),
        ("total", f"IF({is_alert(threshold=threshold)}, 'alerts', NULL)"),
        ("category", "category"),
        ("importance", "importance"),
    )
    default_totals = unpivot_labels(
        gold.sparkSession.range(0, 1, 1, 1),
        0,
        *(("total", f"'{label}'") for label in ("articles", "enriched", "alerts")),
    )
    combined = article_labels.union(enrichment_labels).union(default_totals)
    return (
        combined.filter("label IS NOT NULL OR chart = 'source'")
        .groupBy("chart", "label")
        .agg(*to_aliased_columns(articles="sum(weight)"))
    )


def chart(df: DataFrame, column: str) -> DataFrame:
    """Count ``articles`` per value of ``column`` for a single chart, preserving the label type."""
    return df.groupBy(column).agg(*to_aliased_columns(articles="count(*)"))


def compute_totals(
    silver: DataFrame, enrichments: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row with the ``articles``, ``enriched`` and ``alerts`` counts."""
    alert_flags = enrichments.selectExpr(f"{is_alert(threshold=threshold)} AS alert")
    return alert_flags.union(silver.selectExpr("NULL")).selectExpr(
        "count_if(alert IS NULL) AS articles",
        "count(alert) AS enriched",
        "count_if(alert) AS alerts",
    )

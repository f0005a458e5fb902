"""Build enrichment rows, validate upserts and join enrichments to articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.display import format_keywords
from newsloom.functions.expressions import list_failed_checks, to_aliased_columns, once
from newsloom.functions.replies import validate_reply
from newsloom.settings import ALERT_THRESHOLD, MAX_IMPORTANCE, MIN_IMPORTANCE

# Upserts have looser rules than model replies: any category, sentiment or keywords are allowed.
_WRITE_VIOLATIONS = list_failed_checks(
    importance=f"importance BETWEEN {MIN_IMPORTANCE} AND {MAX_IMPORTANCE}",
    **{
        name: f"{name} IS NOT NULL"
        for name in ("summary", "category", "sentiment", "reason")
    },
)


def is_alert(importance: str = "importance", threshold: int = ALERT_THRESHOLD) -> str:
    """Return a SQL predicate for whether ``importance`` meets the alert threshold."""
    if not MIN_IMPORTANCE <= threshold <= MAX_IMPORTANCE:
        raise ValueError(
            f"the threshold must lie from {MIN_IMPORTANCE} to {MAX_IMPORTANCE}"
        )
    return f"({importance} >= {threshold})"


def classify_calls(model_replies: DataFrame) -> DataFrame:
    """Deduplicate recorded model calls and add ``outcome``, ``bad_fields`` and ``result``."""
    return (
        model_replies.distinct()
        .selectExpr("*", f"{once(validate_reply('reply', 'error_text'))} AS verdict")
        .selectExpr("* EXCEPT (reply, error_text, verdict)", "verdict.*")
        .drop("error")
    )


def to_enrichments(outcomes: DataFrame, processed_at: str) -> DataFrame:
    """Convert successful scoring outcomes to enrichment table rows."""
    return outcomes.filter("status = 'enriched'").selectExpr(
        "article_id", "result.*", "model", f"{processed_at} AS processed_at"
    )


def rejected_writes(writes: DataFrame) -> DataFrame:
    """Return the writes that fail validation, with their ``bad_fields``."""
    return writes.selectExpr("*", f"{_WRITE_VIOLATIONS} AS bad_fields").filter(
        "bad_fields != ''"
    )


def accepted_writes(writes: DataFrame) -> DataFrame:
    """Return the writes that pass validation, replacing null keywords with an empty array."""
    valid_writes = writes.filter(f"{_WRITE_VIOLATIONS} = ''")
    return valid_writes.withColumn("keywords", F.expr("coalesce(keywords, array())"))


def get_latest_valid_writes(writes: DataFrame) -> DataFrame:
    """Return each article's latest valid write by ``write_id``, with an ``accepted_writes`` count."""
    value_columns = [name for name in schemas.ENRICHMENTS.names if name != "article_id"]
    latest_exprs = {name: f"max_by({name}, write_id)" for name in value_columns}
    per_article = accepted_writes(writes).groupBy("article_id")
    return per_article.agg(
        *to_aliased_columns(
            **latest_exprs, write_id="max(write_id)", accepted_writes="count(*)"
        )
    )


def changes(enrichments: DataFrame, writes: DataFrame) -> DataFrame:
    """Preview how upserting ``writes`` would change each article's enrichment and alert status."""
    existing = enrichments.selectExpr(
        "article_id",
        "true AS stored",
        "importance AS old_importance",
        "category AS old_category",
    )
    old_alert = f"coalesce({is_alert('old_importance')}, false)"
    new_alert = is_alert()
    return (
        get_latest_valid_writes(writes)
        .join(existing, "article_id", "left")
        .selectExpr(
            "article_id",
            "IF(stored, 'replaced', 'inserted') AS change_type",
            "accepted_writes",
            "old_importance",
            "importance AS new_importance",
            "old_category",
            "category AS new_category",
            f"IF({old_alert} = {new_alert}, 'none', IF({new_alert}, 'raised', 'withdrawn')) AS alert_change",
        )
    )


def with_scores(articles: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Add ``importance`` and ``category``, both null until an article is enriched."""
    scores = enrichments.select("article_id", "importance", "category")
    return articles.join(scores, "article_id", "left")


def with_keywords_joined(df: DataFrame) -> DataFrame:
    """Format the ``keywords`` array as a string for flat exports."""
    return df.withColumn("keywords", F.expr(format_keywords("keywords")))

"""The queue of articles awaiting enrichment, and the daily budget that limits each batch."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from newsloom.functions.expressions import time_literal
from newsloom.functions.replies import (
    PROMPT_INSTRUCTION,
    PROMPT_CONTENT_LENGTH,
    article_block,
    prompt,
)
from newsloom.operators.ordering import top_k, with_global_row_number
from newsloom.settings import EnrichmentLimits

NEWEST_FIRST = ("published DESC", "article_id")


def get_unenriched_articles(articles: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Return articles without an enrichment. Failed articles remain until a retry succeeds."""
    return articles.join(enrichments.select("article_id"), "article_id", "left_anti")


def with_queue_position(backlog: DataFrame) -> DataFrame:
    """Add ``queue_pos`` to the whole backlog: newest first, undated articles last."""
    return with_global_row_number(backlog, NEWEST_FIRST, "queue_pos")


def budget(runs: DataFrame, limits: EnrichmentLimits, now: datetime) -> DataFrame:
    """Return one row: the budget ``used`` since UTC midnight, ``remaining`` and ``batch_size``."""
    midnight = now.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    runs_today = runs.filter(f"run_at >= {time_literal(midnight)}")
    remaining = f"greatest({limits.daily_budget} - used, 0)"
    return runs_today.selectExpr("coalesce(sum(ai_calls), 0) AS used").selectExpr(
        "used",
        f"{remaining} AS remaining",
        f"CAST(least({remaining}, {limits.cycle_cap}) AS INT) AS batch_size",
    )


def select_next_batch(
    backlog: DataFrame, runs: DataFrame, limits: EnrichmentLimits, now: datetime
) -> DataFrame:
    """Return the head of the queue, limited by the cycle cap and today's remaining budget."""
    batch_size = budget(runs, limits, now).first().batch_size
    return top_k(backlog, NEWEST_FIRST, batch_size, "queue_pos").selectExpr(
        "queue_pos", "article_id", "title", "source", "url", "content_clean"
    )


def build_prompts(
    articles: DataFrame, instruction: str = PROMPT_INSTRUCTION
) -> DataFrame:
    """Build each article's prompt and flag whether its text was ``truncated`` to fit."""
    blocks = articles.selectExpr(
        "article_id",
        f"{article_block('source', 'title', 'content_clean')} AS article_block",
        f"length(content_clean) > {PROMPT_CONTENT_LENGTH} AS truncated",
    )
    return blocks.selectExpr("*", f"{prompt('article_block', instruction)} AS prompt")

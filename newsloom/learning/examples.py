"""Time-based train/test/backlog splitting of articles, and evaluation of predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from newsloom.functions.expressions import time_literal
from newsloom.functions.text import words
from newsloom.session import materialize_with_metrics

log = logging.getLogger(__name__)

# SQL expressions for an article's full text, its lowercase tokens, and those plus a source token.
TEXT = "concat_ws(' ', title, content_clean)"
WORDS = words(f"lower({TEXT})")
TERMS = f"array_append({WORDS}, concat('source:', coalesce(source, '')))"


@dataclass(frozen=True)
class DatasetSplit:
    """Articles with ``split_name`` and their ``actual`` label, which is null for backlog rows."""

    training: DataFrame
    others: DataFrame
    training_size: int


@dataclass(frozen=True)
class Evaluation:
    """Predictions for the test set and backlog, with a metric computed on the test set."""

    predictions: DataFrame
    measure: str
    quality: float | None


def split_examples(
    silver: DataFrame, enrichments: DataFrame, label_expr: str, cutoff: datetime
) -> DatasetSplit:
    """Split articles by scoring time to mimic production: train before ``cutoff``, else test.

    Unscored articles go to the backlog.
    """
    labels = enrichments.selectExpr(
        "article_id",
        f"IF(processed_at < {time_literal(cutoff)}, 'train', 'test') AS split_name",
        f"{label_expr} AS actual",
    )
    articles = silver.select("article_id", "title", "content_clean", "source")
    dataset, metrics = materialize_with_metrics(
        articles.join(labels, "article_id", "left").fillna({"split_name": "backlog"}),
        training="count_if(split_name = 'train')",
    )
    if not metrics["training"]:
        raise ValueError(
            f"nothing to learn from: no article was scored before {cutoff}"
        )
    return DatasetSplit(
        dataset.filter("split_name = 'train'"),
        dataset.filter("split_name != 'train'"),
        metrics["training"],
    )


def evaluate(predictions: DataFrame, metric_name: str, metric_expr: str) -> Evaluation:
    """Materialize predictions and report an aggregate metric of ``predicted`` against ``actual``."""
    materialized, metrics = materialize_with_metrics(
        predictions.select("article_id", "split_name", "actual", "predicted"),
        quality=metric_expr,
    )
    log.info("%s on the test articles: %s", metric_name, metrics["quality"])
    return Evaluation(materialized, metric_name, metrics["quality"])

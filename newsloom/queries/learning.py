"""Queries that train models on past enrichments and score the test set and the backlog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.display import format_keywords, normalize_sentiment
from newsloom.functions.text import normalize_keywords
from newsloom.learning import importance, keywords, labels, topics
from newsloom.learning.examples import DatasetSplit, split_examples
from newsloom.operators.ordering import with_global_row_number
from newsloom.queries.export import Export
from newsloom.session import new_scratch_path

# Default train/test cutoff: enrichments at or after this time are held out for testing.
TEST_CUTOFF = datetime(2026, 6, 23, tzinfo=UTC)


def _load_examples(
    spark: SparkSession, data_dir: str, label: str, cutoff: datetime
) -> DatasetSplit:
    export = Export(spark, data_dir)
    return split_examples(export.silver(), export.enrichments(), label, cutoff)


def learn_importance(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_CUTOFF
) -> DataFrame:
    """Predict importance and rank the backlog by it, so the budget is spent on likely alerts."""
    examples = _load_examples(spark, data_dir, "importance", cutoff)
    predictions = importance.learn_importance(
        examples, new_scratch_path(spark, "model")
    ).predictions
    ranked_backlog = with_global_row_number(
        predictions.filter("split_name = 'backlog'"),
        ["predicted DESC", "article_id"],
        "queue_pos",
    )
    return predictions.filter("split_name = 'test'").unionByName(
        ranked_backlog, allowMissingColumns=True
    )


def learn_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_CUTOFF
) -> DataFrame:
    """Predict a category for every article outside the training set."""
    examples = _load_examples(spark, data_dir, "category", cutoff)
    model_path = new_scratch_path(spark, "model")
    return labels.learn_label(examples, model_path, count_repeats=True).predictions


def learn_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_CUTOFF
) -> DataFrame:
    """Predict sentiment for every article outside the training set."""
    examples = _load_examples(spark, data_dir, normalize_sentiment("sentiment"), cutoff)
    model_path = new_scratch_path(spark, "model")
    return labels.learn_label(examples, model_path, count_repeats=False).predictions


def learn_keywords(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_CUTOFF
) -> DataFrame:
    """Predict three to six keywords for every article outside the training set."""
    examples = _load_examples(spark, data_dir, normalize_keywords("keywords"), cutoff)
    predictions = keywords.learn_keywords(
        examples, new_scratch_path(spark, "model")
    ).predictions
    keywords_expr = format_keywords("predicted")
    return predictions.selectExpr(
        "article_id", "split_name", f"{keywords_expr} AS predicted"
    )


def learn_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 40-topic model on article text and return each article's topic and its terms."""
    return topics.learn_topics(Export(spark, data_dir).silver())

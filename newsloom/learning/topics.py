"""Topic modelling of article text using spherical k-means on weighted, hashed term counts."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns
from newsloom.learning.examples import TEXT
from newsloom.operators.ordering import over, top_k_per_group
from newsloom.operators.skew import broadcast_or_salted_lookup
from newsloom.session import materialize, materialize_with_metrics

NUM_TOPICS = 40
NUM_FEATURES = 1 << 15
MAX_ITERATIONS = 10
TERMS_PER_TOPIC_NAME = 5


def tokenize_articles(articles: DataFrame) -> DataFrame:
    """Return each article's id and lowercase terms.

    ``floor`` is a small constant feature that prevents zero vectors, for which cosine distance is
    undefined, when an article has no words.
    """
    terms_expr = rf"regexp_extract_all(lower({TEXT}), r'[\p{{L}}\p{{M}}]+', 0)"
    return articles.selectExpr("article_id", f"{terms_expr} AS terms", "1e-3 AS floor")


def fit_topic_model(
    documents: DataFrame,
    num_topics: int = NUM_TOPICS,
    num_features: int = NUM_FEATURES,
    seed: int = 1,
) -> PipelineModel:
    """Fit up to ``num_topics`` topics to the output of :func:`tokenize_articles`, using all terms.

    With IDF alone, names would get the highest weights and produce single-story topics. To offset
    this, a term's weight also grows logarithmically with its document frequency.
    """
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="counts"
    )
    idf_model = IDF(inputCol="counts").fit(hashing_tf.transform(documents))
    term_weights = idf_model.idf.toArray() * np.log1p(
        idf_model.numDocs / np.exp(idf_model.idf.toArray())
    )
    scaler = ElementwiseProduct(
        scalingVec=term_weights, inputCol="counts", outputCol="weights"
    )
    assembler = VectorAssembler(inputCols=["weights", "floor"], outputCol="features")
    kmeans = KMeans(
        k=num_topics,
        distanceMeasure="cosine",
        maxIter=MAX_ITERATIONS,
        seed=seed,
        predictionCol="topic_id",
    )
    return Pipeline(stages=[hashing_tf, scaler, assembler, kmeans]).fit(documents)


def assign(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each article's ``topic_id`` and that topic's most distinctive ``topic_terms``."""
    assignments = materialize(
        model.transform(documents).select("article_id", "topic_id", "terms")
    )
    term_scores = (
        assignments.selectExpr("topic_id", "explode(array_distinct(terms)) AS term")
        .groupBy("topic_id", "term")
        .agg(*to_aliased_columns(articles="count(*)"))
        .selectExpr(
            "*", f"articles / sum(articles) {over(['term'])} * articles AS merit"
        )
    )
    topic_names = (
        top_k_per_group(
            term_scores, ["topic_id"], ["merit DESC", "term"], TERMS_PER_TOPIC_NAME
        )
        .groupBy("topic_id")
        .agg(
            *to_aliased_columns(
                named_by="sort_array(collect_list(struct(pos, term))).term"
            )
        )
    )
    num_topics = model.stages[-1].getK()
    return broadcast_or_salted_lookup(
        assignments, topic_names, num_topics, ["topic_id"], "article_id", "left"
    ).selectExpr("article_id", "topic_id", "concat_ws(', ', named_by) AS topic_terms")


def learn_topics(silver: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Fit a topic model on all articles and assign each article to a topic."""
    documents, metrics = materialize_with_metrics(
        tokenize_articles(silver), words="sum(size(terms))"
    )
    if not metrics["words"]:
        raise ValueError("nothing to learn from: no article has any words")
    return assign(documents, fit_topic_model(documents, num_topics))

"""Keyword extraction: predict which words of an article are its keywords.

The model has two parts. A word's *role* in an article (title presence, capitalisation, frequency)
gives a base rate. A per-word lift then scales that rate by the ratio of the word's observed keyword
count to the count expected from its roles. Unseen words, usually names, use the base rate alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, text_literals
from newsloom.functions.text import words
from newsloom.learning.examples import Evaluation, DatasetSplit, evaluate
from newsloom.operators.ordering import top_k, top_k_per_group
from newsloom.operators.skew import broadcast_or_salted_lookup
from newsloom.session import materialize

MIN_PREDICTED_KEYWORDS = 3
MAX_PREDICTED_KEYWORDS = 6

# Minimum probability for selecting a word beyond the first MIN_PREDICTED_KEYWORDS.
PROBABILITY_THRESHOLD = 0.3

# Encodes a word's frequency, title presence and capitalisation in an article as one of 20 values.
_ROLE_EXPR = "CAST(least(count(*), 5) AS INT) * 4 + max(in_title) * 2 + min(CAST(written != word AS INT))"

# Cast to single precision so that the summation order across tasks cannot affect tie-breaking.
_PROBABILITY_EXPR = "CAST(coalesce(rate, 0.1D) * coalesce(lift, 1D) AS FLOAT)"

_ROLE_STATS_SCHEMA = schemas.build_schema(role=schemas.INT, rate=schemas.DOUBLE)
_WORD_STATS_SCHEMA = schemas.build_schema(
    word=schemas.STRING, lift=schemas.DOUBLE, tagged=schemas.LONG
)


def _explode_words(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``word`` occurrence. Repartitions first to avoid shuffling the words."""
    fields = articles.repartition("article_id").selectExpr(
        "article_id",
        *keep_cols,
        "stack(2, title, 1, content_clean, 0) AS (text, in_title)",
    )
    tokens = fields.selectExpr(
        "* EXCEPT (text)", f"explode({words('text')}) AS written"
    )
    return tokens.selectExpr("*", "lower(written) AS word")


def train(dataset: DatasetSplit, path: str) -> None:
    """Train on the keyword lists in ``actual`` and save to ``path``, which must not exist."""
    word_role_counts = materialize(
        _explode_words(dataset.training, "actual")
        .groupBy("article_id", "word")
        .agg(
            *to_aliased_columns(
                role=_ROLE_EXPR, is_keyword="bool_or(array_contains(actual, word))"
            )
        )
        .groupBy("word", "role")
        .agg(*to_aliased_columns(seen="count(*)", tagged="count_if(is_keyword)"))
    )
    role_stats = word_role_counts.groupBy("role").agg(
        *to_aliased_columns(rate="(sum(tagged) + 0.1D) / (sum(seen) + 1)")
    )
    role_stats.write.parquet(f"{path}/roles")
    word_counts = (
        word_role_counts.join(F.broadcast(role_stats), "role")
        .groupBy("word")
        .agg(*to_aliased_columns(tagged="sum(tagged)", expected="sum(seen * rate)"))
    )
    word_stats = word_counts.selectExpr(
        "word", "(tagged + 1) / (expected + 1) AS lift", "tagged"
    )
    word_stats.write.parquet(f"{path}/words")


def tag(articles: DataFrame, path: str) -> DataFrame:
    """Add the keywords ``predicted`` by the model saved at ``path``, most probable first.

    Articles with too few candidate words are padded with the most frequent training keywords.
    """
    reader = articles.sparkSession.read
    role_stats = reader.schema(_ROLE_STATS_SCHEMA).parquet(f"{path}/roles")
    word_stats = reader.schema(_WORD_STATS_SCHEMA).parquet(f"{path}/words")
    candidates = (
        _explode_words(articles)
        .groupBy("article_id", "word")
        .agg(*to_aliased_columns(role=_ROLE_EXPR))
        .join(F.broadcast(role_stats), "role", "left")
    )
    enriched = broadcast_or_salted_lookup(
        candidates, word_stats, word_stats.count(), ["word"], "article_id", "left"
    )
    scored = enriched.selectExpr("article_id", "word", f"{_PROBABILITY_EXPR} AS chance")
    top_candidates = top_k_per_group(
        scored, ["article_id"], ["chance DESC", "word"], MAX_PREDICTED_KEYWORDS
    )
    keyword_lists = (
        top_candidates.filter(
            f"pos <= {MIN_PREDICTED_KEYWORDS} OR chance >= {PROBABILITY_THRESHOLD}"
        )
        .groupBy("article_id")
        .agg(
            *to_aliased_columns(
                found="sort_array(collect_list(struct(pos, word))).word"
            )
        )
    )
    keywords_expr = "coalesce(found, array())"
    fallback_keywords = top_k(
        word_stats, ["tagged DESC", "word"], MIN_PREDICTED_KEYWORDS
    ).collect()
    padded_expr = f"array_union({keywords_expr}, array({text_literals(row.word for row in fallback_keywords)}))"
    return articles.join(keyword_lists, "article_id", "left").selectExpr(
        *articles.columns,
        f"slice({padded_expr}, 1, greatest(size({keywords_expr}), {MIN_PREDICTED_KEYWORDS})) AS predicted",
    )


def learn_keywords(dataset: DatasetSplit, path: str) -> Evaluation:
    """Train and save the model, then tag the non-training articles with it and evaluate F1."""
    train(dataset, path)
    true_positives_expr = "sum(array_size(array_intersect(predicted, actual)))"
    f1_expr = f"try_divide(2 * {true_positives_expr}, sum(array_size(predicted) + array_size(actual)))"
    return evaluate(tag(dataset.others, path), "F1", f1_expr)

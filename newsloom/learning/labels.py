"""A category or sentiment from an article's words, by multinomial naive Bayes.

The model is a table with a row for each term and each label that it occurred with, so it holds all
terms and labels however many there are. With add-one smoothing, a term seen ``n`` times adds
``ln(n + 1) - ln(all terms of the label + vocabulary)`` to a label's score. The first part is the
row's ``weight``; the second is the label's ``cost`` for each known term of an article.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, struct
from newsloom.learning.examples import TERMS, Evaluation, DatasetSplit, evaluate
from newsloom.operators.ordering import over
from newsloom.operators.skew import tiered_lookup
from newsloom.session import materialize, materialize_with_metrics
from newsloom.sources.tables import create_local_df

# A term that every article has once. Its rows hold the labels' priors and costs.
_PRIOR_TERM = "'*'"

# Each term also has a row without a label and of weight 1, by which known terms are counted.
_MODEL_SCHEMA = schemas.build_schema(
    term=schemas.STRING,
    label=schemas.STRING,
    weight=schemas.DOUBLE,
    cost=schemas.DOUBLE,
)

# For scoring, each label has a slot; slot 0 counts the known terms. An article's sums are shuffled
# in pages of this many slots, since its id takes more room than a sum.
_LABELS_PER_PAGE = 32

_LABEL_SCHEMA = schemas.build_schema(
    slot=schemas.INT, label=schemas.STRING, cost=schemas.DOUBLE
)
_LABEL_PAGE_SCHEMA = schemas.build_schema(
    page=schemas.LONG, labels=ArrayType(_LABEL_SCHEMA)
)


def _explode_terms(articles: DataFrame, count_repeats: bool, *keep: str) -> DataFrame:
    terms = TERMS if count_repeats else f"array_distinct({TERMS})"
    return articles.selectExpr(
        *keep, f"explode(array_append({terms}, {_PRIOR_TERM})) AS term"
    )


def train(examples: DatasetSplit, path: str, count_repeats: bool) -> None:
    """Fit the model to the text label ``actual`` and save it at ``path``, which must be new.

    How often a word occurs tells much about a topic and little about a tone, hence the choice.
    """
    occurrences = _explode_terms(examples.training, count_repeats, "actual AS label")
    by_label = occurrences.groupBy("term", "label").agg(
        *to_aliased_columns(n="count(*)")
    )
    counts, measured = materialize_with_metrics(
        by_label.cube("term", "label").agg(
            *to_aliased_columns(
                n="sum(n)", articles=f"sum(IF(term = {_PRIOR_TERM}, n, 0))"
            )
        ),
        vocabulary=f"count_if(label IS NULL AND term != {_PRIOR_TERM})",
    )
    counts.filter(f"coalesce(term != {_PRIOR_TERM}, label IS NOT NULL)").selectExpr(
        f"coalesce(term, {_PRIOR_TERM}) AS term",
        "label",
        "IF(label IS NULL, 1D, ln(IF(term IS NULL, articles, n) + 1)) AS weight",
        f"IF(term IS NULL, ln(n - articles + {measured['vocabulary']}L), 0D) AS cost",
    ).write.parquet(path)


def _join_term_weights(
    occurrences: DataFrame, model: DataFrame, labels: list[dict]
) -> DataFrame:
    """The ``weight`` that each occurrence adds to each ``slot`` of its article.

    A term's rows are looked up as one list, and only unpacked where they are summed.
    """
    slots = create_local_df(model.sparkSession, labels, _LABEL_SCHEMA).select(
        "label", "slot"
    )
    slotted = model.join(F.broadcast(slots), "label", "left").fillna({"slot": 0})
    terms = materialize(
        slotted.groupBy("term").agg(
            *to_aliased_columns(
                seen="sum(IF(label IS NULL, 0D, round(expm1(weight))))",
                weights="collect_list(struct(slot, weight))",
            )
        )
    )
    found = tiered_lookup(
        occurrences, terms, "seen", "size(weights)", ["term"], "article_id"
    )
    return found.selectExpr("article_id", "inline(weights)")


def _sum_weights_by_page(evidence: DataFrame, labels: list[dict]) -> DataFrame:
    """For each article and page: its ``labels``, their ``sums`` and the count ``known_terms``."""
    width = min(len(labels), _LABELS_PER_PAGE)
    pages = [
        {"page": first // width, "labels": labels[first : first + width]}
        for first in range(0, len(labels), width)
    ]
    # A constant is left out of the shuffle's key, so later steps by article need no other shuffle.
    page = f"slot DIV {width}" if len(pages) > 1 else "0L"
    sums = ", ".join(
        f"sum(IF(slot % {width} = {place}, weight, 0D))" for place in range(width)
    )
    known_terms = f"sum(IF(page = 0, sums[0], 0D)) {over(['article_id'])}"
    return (
        evidence.groupBy("article_id", *to_aliased_columns(page=page))
        .agg(*to_aliased_columns(sums=f"array({sums})"))
        .selectExpr("*", f"{known_terms} AS known_terms")
        .join(
            F.broadcast(
                create_local_df(evidence.sparkSession, pages, _LABEL_PAGE_SCHEMA)
            ),
            "page",
        )
    )


def classify(
    articles: DataFrame, path: str, count_repeats: bool, *keep: str
) -> DataFrame:
    """Each article's id, the columns ``keep``, and the label ``predicted`` by a saved model."""
    model = articles.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    costs = model.filter(f"term = {_PRIOR_TERM}").select("label", "cost").collect()
    labels = [
        {"slot": slot, "label": label, "cost": cost}
        for slot, (label, cost) in enumerate([(None, None), *sorted(costs)])
    ]
    evidence = _join_term_weights(
        _explode_terms(articles, count_repeats, "article_id"), model, labels
    )
    # Rounded, so that the order in which tasks summed the weights cannot break ties.
    choice = struct(loss="round(one.cost * known_terms - weight, 6)", label="one.label")
    choices = f"zip_with(labels, sums, (one, weight) -> {choice})"
    page_best = f"array_min(filter({choices}, choice -> choice.label IS NOT NULL))"
    best = (
        _sum_weights_by_page(evidence, labels)
        .selectExpr("article_id", f"{page_best} AS choice")
        .groupBy("article_id")
        .agg(*to_aliased_columns(predicted="min(choice).label"))
    )
    return articles.select("article_id", *keep).join(best, "article_id")


def learn_label(examples: DatasetSplit, path: str, count_repeats: bool) -> Evaluation:
    """Train and save a model, then label all other articles with the saved copy."""
    train(examples, path, count_repeats)
    predictions = classify(examples.others, path, count_repeats, "split_name", "actual")
    return evaluate(predictions, "accuracy", "avg(CAST(predicted = actual AS INT))")

"""Model provider reliability and agreement metrics, based on calls classified by outcome."""

from pyspark.sql import DataFrame

from newsloom.functions.expressions import (
    to_aliased_columns,
    text_literal,
    text_literals,
)
from newsloom.operators.enrichments import is_alert
from newsloom.operators.ordering import count_value_frequencies, exact_percentile

OUTCOMES = ("ok", "invalid", "quota", "error")


def compute_model_reliability(calls: DataFrame) -> DataFrame:
    """Count each model's calls by outcome, with mean and exact p95 latency of successful calls."""
    call_latencies = calls.selectExpr(
        "model", "outcome", "IF(outcome = 'ok', latency_ms, NULL) AS ms"
    )
    latency_counts = count_value_frequencies(
        call_latencies.selectExpr("*", "ms IS NULL AS untimed"),
        ["model", "outcome", "untimed"],
        "ms",
    )
    return latency_counts.groupBy("model").agg(
        *to_aliased_columns(
            calls="sum(occurrences)",
            **{
                f"{o}_calls": f"sum(IF(outcome = '{o}', occurrences, 0))"
                for o in OUTCOMES
            },
            avg_ms="sum(CAST(ms AS DOUBLE) * occurrences) / sum(IF(untimed, NULL, occurrences))",
            p95_ms=exact_percentile("ms", 95),
        )
    )


def compute_model_agreement(calls: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Measure agreement by the primary's category where both models' first responses are valid."""
    first_calls = calls.filter(
        f"call_no = 1 AND model IN ({text_literals([primary, fallback])}) AND outcome = 'ok'"
    )
    prediction = "struct(result.category, result.sentiment, result.importance)"
    prediction_pairs = first_calls.groupBy("article_id").agg(
        *to_aliased_columns(
            first=f"any_value({prediction}) FILTER (WHERE model = {text_literal(primary)})",
            second=f"any_value({prediction}) FILTER (WHERE model = {text_literal(fallback)})",
        )
    )
    is_primary_alert = is_alert("first.importance")
    is_fallback_alert = is_alert("second.importance")
    return (
        prediction_pairs.dropna()
        .groupBy(*to_aliased_columns(category="first.category"))
        .agg(
            *to_aliased_columns(
                articles="count(*)",
                same_category="count_if(first.category = second.category)",
                same_sentiment="count_if(first.sentiment = second.sentiment)",
                alerts_missed=f"count_if({is_primary_alert} AND NOT {is_fallback_alert})",
                alerts_added=f"count_if({is_fallback_alert} AND NOT {is_primary_alert})",
                mean_abs_diff="avg(abs(first.importance - second.importance))",
            )
        )
    )

"""Sketch-based approximations of metrics that are too expensive to recompute exactly."""

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, text_literals
from newsloom.functions.times import seconds_between, utc_date
from newsloom.operators.medallion import clean_headers

DAILY_SKETCH_SCHEMA = schemas.build_schema(
    ingest_day=schemas.DATE, deliveries=schemas.LONG, sketch=schemas.BINARY
)

# 2 ** 14 registers: at most 16 KB per day, for a standard error below 1%.
SKETCH_LOG_SIZE = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def daily_sketches(bronze: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of article ids per UTC ingestion date."""
    # Hash ids first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(article_id), {SKETCH_LOG_SIZE})"
    by_day = bronze.groupBy(*to_aliased_columns(ingest_day=utc_date("ingested_at")))
    return by_day.agg(*to_aliased_columns(deliveries="count(*)", sketch=sketch_expr))


def estimate_distinct_articles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct article counts from daily sketches."""

    def estimate_over_window(lookback: str) -> str:
        window = f"OVER (ORDER BY ingest_day RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW)"
        return f"hll_sketch_estimate(hll_union_agg(sketch) {window})"

    return sketches.selectExpr(
        "ingest_day",
        "deliveries",
        "hll_sketch_estimate(sketch) AS day_articles",
        f"{estimate_over_window('6')} AS week_articles",
        f"{estimate_over_window('UNBOUNDED')} AS total_articles",
    )


def compute_ingest_lag(bronze: DataFrame) -> DataFrame:
    """Compute approximate percentiles of fetch-to-ingest lag in seconds, per source."""
    lags = clean_headers(bronze).selectExpr(
        "source", f"{seconds_between('fetched_at', 'ingested_at')} AS lag"
    )
    percentiles = (
        f"approx_percentile(lag, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})"
    )
    per_source = lags.groupBy("source").agg(
        *to_aliased_columns(deliveries="count(lag)", p=percentiles)
    )
    return per_source.filter("deliveries > 0").selectExpr(
        "source", "deliveries", "p[0] AS p50_s", "p[1] AS p95_s", "p[2] AS p99_s"
    )


def find_frequent_articles(bronze: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find article ids that account for at least ``1 / inverse_support`` of all deliveries.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, and a second scan
    counts only those, so no task needs a counter for every article.
    """
    candidates = bronze.freqItems(
        ["article_id"], support=0.5 / inverse_support
    ).first()[0]
    candidate_expr = (
        f"IF(article_id IN ({text_literals(candidates) or 'NULL'}), article_id, NULL)"
    )
    counts = bronze.groupBy(*to_aliased_columns(article_id=candidate_expr)).agg(
        *to_aliased_columns(deliveries="count(*)")
    )
    return counts.selectExpr("*", "sum(deliveries) OVER () AS total_deliveries").filter(
        f"article_id IS NOT NULL AND deliveries * {inverse_support} >= total_deliveries"
    )

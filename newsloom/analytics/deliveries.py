"""Reports on bronze redeliveries, revisions and id collisions that silver deduplicates away."""

from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns, once
from newsloom.functions.text import fingerprint
from newsloom.operators.medallion import (
    DELIVERY_ORDER,
    clean_deliveries,
    clean_fields,
    clean_headers,
    parse_payload,
)
from newsloom.operators.ordering import Sequences


def counts(bronze: DataFrame) -> DataFrame:
    """Return one row with the delivery count and the distinct offset, article and batch counts."""
    return bronze.selectExpr(
        "count(*) AS deliveries",
        "count(DISTINCT kafka_offset) AS offsets",
        "count(DISTINCT article_id) AS articles",
        "count(DISTINCT ingested_at) AS batches",
    )


def batches(bronze: DataFrame) -> DataFrame:
    """Count deliveries, redeliveries, new articles and cumulative silver rows per ingest batch."""
    per_offset = bronze.groupBy("kafka_offset", "ingested_at").agg(
        *to_aliased_columns(deliveries="count(*)")
    )
    offset_first_seen = per_offset.groupBy("kafka_offset").agg(
        *to_aliased_columns(
            first_time="min_by(deliveries, ingested_at)", ingested_at="min(ingested_at)"
        )
    )
    article_first_seen = bronze.groupBy("article_id").agg(
        *to_aliased_columns(ingested_at="min(ingested_at)", new="1")
    )
    combined = per_offset.unionByName(
        offset_first_seen, allowMissingColumns=True
    ).unionByName(article_first_seen, allowMissingColumns=True)
    per_batch = combined.groupBy("ingested_at").agg(
        *to_aliased_columns(
            deliveries="sum(deliveries)",
            redelivered="sum(deliveries) - coalesce(sum(first_time), 0)",
            new_articles="count(new)",
        )
    )
    timeline = Sequences.of(per_batch, [], ["ingested_at"])
    return timeline.with_running_total("new_articles", "articles_total").rows.drop(
        "articles_total_all"
    )


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of article versions with their validity intervals.

    A new version starts when the cleaned title or content differs from the previous delivery.
    Content is compared by hash to keep shuffled rows small.
    """
    version_expr = (
        f"struct(title, {fingerprint('content_clean')} AS text, "
        "CAST(length(content_clean) AS BIGINT) AS content_length)"
    )
    deliveries = clean_deliveries(bronze).selectExpr(
        "article_id", "ingested_at", "kafka_offset", f"{version_expr} AS version"
    )
    histories = Sequences.of(
        deliveries.distinct(), ["article_id"], ["ingested_at", "kafka_offset"]
    )
    return histories.runs("version", "ingested_at").selectExpr(
        "article_id",
        "run_no AS version_no",
        "version.title",
        "version.content_length",
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "run_rows AS deliveries",
    )


def find_id_collisions(bronze: DataFrame) -> DataFrame:
    """Find ids with multiple URLs or sources, and count deliveries of URLs that silver discards."""
    field_values = clean_headers(bronze).selectExpr(
        "article_id",
        f"{DELIVERY_ORDER} AS arrival",
        "stack(3, 'url', url, 'source', source, 'title', title) AS (field, value)",
    )
    value_counts = field_values.groupBy("article_id", "field", "value").agg(
        *to_aliased_columns(copies="count(*)", arrival="min(arrival)")
    )
    non_empty_count = "IF(value != '', copies, 0)"
    url_filter = "FILTER (WHERE field = 'url')"
    per_article = value_counts.groupBy("article_id").agg(
        *to_aliased_columns(
            urls="count_if(field = 'url' AND value != '')",
            sources="count_if(field = 'source' AND value != '')",
            titles="count_if(field = 'title' AND value != '')",
            deliveries=f"sum(copies) {url_filter}",
            kept_url=f"min_by(value, arrival) {url_filter}",
            kept_source="min_by(value, arrival) FILTER (WHERE field = 'source')",
            hidden=f"sum({non_empty_count}) {url_filter} - min_by({non_empty_count}, arrival) {url_filter}",
        )
    )
    return per_article.filter("urls > 1 OR sources > 1")


def stale_enrichments(bronze: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Find enriched articles whose latest delivery differs from the first (the model's input)."""
    payloads = bronze.groupBy("article_id").agg(
        *to_aliased_columns(
            first=f"min_by(payload, {DELIVERY_ORDER})",
            last=f"max_by(payload, {DELIVERY_ORDER})",
            latest_at="max(ingested_at)",
        )
    )
    scored = payloads.filter("first != last").join(
        enrichments.select("article_id", "importance"), "article_id"
    )
    parsed_expr = (
        f"struct({parse_payload('first')} AS first, {parse_payload('last')} AS last)"
    )
    first = clean_fields("parsed.first")
    last = clean_fields("parsed.last")
    compared = scored.selectExpr("*", f"{once(parsed_expr)} AS parsed").selectExpr(
        "article_id",
        "importance",
        f"{first['title']} AS scored_title",
        f"{last['title']} AS latest_title",
        f"{first['title']} IS DISTINCT FROM {last['title']} AS title_changed",
        "parsed.first.content IS DISTINCT FROM parsed.last.content "
        f"AND {first['content_clean']} != {last['content_clean']} AS content_changed",
        "latest_at",
    )
    return compared.filter("title_changed OR content_changed")

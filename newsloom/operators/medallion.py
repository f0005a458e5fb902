"""Medallion layers: bronze (all deliveries), silver (clean, deduplicated), gold (reading metrics)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, once
from newsloom.functions.text import (
    reading_minutes,
    strip_markup,
    trim_spaces,
    word_count,
)
from newsloom.functions.times import parse_iso_time, utc_hour

# Sort key that orders an article's deliveries by arrival.
DELIVERY_ORDER = "struct(ingested_at, kafka_offset)"

_HEADER_FIELDS = ("title", "url", "source", "published", "fetched_at")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_payload(
    payload: str, fields: Sequence[str] = (*_HEADER_FIELDS, "content")
) -> str:
    """Return SQL parsing a bronze payload to a struct of strings, null if missing or malformed."""
    schema = ", ".join(f"{name} STRING" for name in fields)
    return f"from_json({payload}, '{schema}', {_STRICT_JSON_OPTIONS})"


def clean_fields(message: str) -> dict[str, str]:
    """Return SQL expressions that clean and cast the fields of a :func:`parse_payload` struct."""
    return {
        "title": trim_spaces(f"{message}.title"),
        "url": f"{message}.url",
        "source": f"{message}.source",
        "published": parse_iso_time(f"{message}.published"),
        "fetched_at": parse_iso_time(f"{message}.fetched_at"),
        "content_clean": strip_markup(f"{message}.content"),
    }


def clean_deliveries(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert bronze rows to the silver schema, followed by ``keep`` columns. Drops no rows."""
    fields = clean_fields("_message")
    return bronze.selectExpr("*", f"{parse_payload('payload')} AS _message").selectExpr(
        *(f"{fields.get(name, name)} AS {name}" for name in schemas.SILVER.names), *keep
    )


def clean_headers(bronze: DataFrame) -> DataFrame:
    """Clean rows like :func:`clean_deliveries`, but omit the content so the parser can skip it."""
    fields = clean_fields("_message")
    parsed = bronze.selectExpr(
        "*", f"{once(parse_payload('payload', _HEADER_FIELDS))} AS _message"
    )
    return parsed.selectExpr(
        "* EXCEPT (payload, _message)",
        *(f"{fields[name]} AS {name}" for name in _HEADER_FIELDS),
    )


def get_first_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the earliest bronze row for each article, with its ``deliveries`` count.

    Partial aggregation shuffles only one row per article per task, regardless of how many times
    the article was delivered.
    """
    return bronze.groupBy("article_id").agg(
        *to_aliased_columns(
            payload=f"min_by(payload, {DELIVERY_ORDER})",
            kafka_offset=f"min_by(kafka_offset, {DELIVERY_ORDER})",
            ingested_at="min(ingested_at)",
            deliveries="count(*)",
        )
    )


def to_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate bronze by article, parsing and cleaning only the earliest delivery."""
    return clean_deliveries(get_first_deliveries(bronze), keep)


def find_existing_articles(bronze_batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the batch's articles already in silver, flagging those it delivered ``earlier``.

    An inner join on narrow columns avoids shuffling silver when the batch is small.
    """
    arrivals = bronze_batch.groupBy("article_id").agg(
        *to_aliased_columns(arrival=f"min({DELIVERY_ORDER})")
    )
    return silver.join(arrivals, "article_id").selectExpr(
        "article_id", f"arrival < {DELIVERY_ORDER} AS earlier"
    )


def to_silver_except(bronze: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build silver rows like :func:`to_silver`, dropping ``excluded`` articles before parsing."""
    remaining = get_first_deliveries(bronze).join(
        excluded.select("article_id"), "article_id", "left_anti"
    )
    return clean_deliveries(remaining)


def to_gold(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build gold rows with each article's length, reading time and UTC publication hour."""
    return silver.selectExpr(
        "*", f"{word_count('content_clean')} AS word_count"
    ).selectExpr(
        "article_id",
        "title",
        "url",
        "source AS source_domain",
        "published",
        "fetched_at",
        "content_clean",
        "CAST(length(content_clean) AS BIGINT) AS article_length",
        "word_count",
        f"{reading_minutes('word_count')} AS reading_time_min",
        f"{utc_hour('published')} AS publish_hour",
        *keep,
    )

"""JSON serialization of outgoing messages and validation of incoming records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import (
    list_failed_checks,
    to_aliased_columns,
    once,
    struct,
    time_literal,
)
from newsloom.functions.strict_json import (
    field,
    field_type,
    is_single_json_object,
    to_json_object,
    parse_json_document,
    decode_utf8_strict,
)
from newsloom.functions.times import format_iso_timestamp, parse_iso_time

REQUIRED_FIELDS = ("article_id", "title", "url", "source")
TIME_FIELDS = ("published", "fetched_at")


def _message_fields() -> dict[str, str]:
    return {
        name: format_iso_timestamp(name) if name in TIME_FIELDS else name
        for name in schemas.MESSAGE.names
    }


def message_json() -> str:
    """Return SQL that losslessly serializes a row's message columns to JSON."""
    return to_json_object(**_message_fields())


def to_records(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert messages to topic records, keyed by article ID to preserve per-article ordering."""
    return messages.selectExpr(
        *keep, "article_id AS record_key", f"{message_json()} AS record_value"
    )


def build_request_bodies(
    requests: DataFrame, messages: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build each request's JSON ``body`` from its ordered messages, or an empty list if none.

    ``published`` is the record count, and ``keys_digest`` lets the receiver verify the order.
    """
    record_json = to_json_object(key="article_id", value=struct(**_message_fields()))
    serialized = messages.selectExpr(
        *keys,
        f"struct({', '.join(order)}, article_id, {record_json} AS json) AS record",
    )
    request_records = serialized.groupBy(*keys).agg(
        *to_aliased_columns(records="sort_array(collect_list(record))")
    )
    return requests.join(request_records, list(keys), "left").selectExpr(
        *requests.columns,
        "coalesce(array_size(records), 0L) AS published",
        "sha2(concat_ws(',', records.article_id), 256) AS keys_digest",
        """concat('{"records":[', concat_ws(',', records.json), ']}') AS body""",
    )


def with_parsed_json(records: DataFrame) -> DataFrame:
    """Parse each ``record_value`` once into ``_doc`` and add a ``_readable`` flag."""
    decoded = records.selectExpr("*", f"{decode_utf8_strict('record_value')} AS _text")
    parsed = decoded.selectExpr("*", f"{once(parse_json_document('_text'))} AS _doc")
    return parsed.selectExpr(
        "* EXCEPT (_text)", f"{is_single_json_object('_doc', '_text')} AS _readable"
    )


def validate(records: DataFrame) -> DataFrame:
    """Validate each ``record_value``, adding the result and the typed message fields.

    ``bad_fields`` lists the invalid fields, or is ``json`` if the value is not exactly one UTF-8
    JSON object. ``valid`` is true when it is empty; only then are the message fields meaningful.
    Missing content defaults to an empty string, and missing timestamps stay null.
    """
    types = {name: field_type("_doc", name) for name in schemas.MESSAGE.names}
    parsed = with_parsed_json(records).selectExpr(
        "*", *(f"{field('_doc', name)} AS {name}" for name in TIME_FIELDS)
    )
    timestamp_exprs = ", ".join(
        f"{parse_iso_time(name)} AS {name}" for name in TIME_FIELDS
    )
    with_timestamps = parsed.selectExpr(
        f"* EXCEPT ({', '.join(TIME_FIELDS)})",
        f"{once(f'struct({timestamp_exprs})')} AS _times",
    )
    bad_fields = list_failed_checks(
        **{name: f"{types[name]} = 'STRING'" for name in REQUIRED_FIELDS},
        content=f"{types['content']} IN ('STRING', 'ABSENT')",
        published=f"_times.published IS NOT NULL OR {types['published']} IN ('VOID', 'ABSENT')",
        fetched_at=f"_times.fetched_at IS NOT NULL OR {types['fetched_at']} = 'ABSENT'",
    )
    return with_timestamps.selectExpr(
        "* EXCEPT (_doc, _readable, _times)",
        *(f"{field('_doc', name)} AS {name}" for name in REQUIRED_FIELDS),
        f"coalesce({field('_doc', 'content')}, '') AS content",
        "_times.*",
        f"IF(_readable, {bad_fields}, 'json') AS bad_fields",
        "bad_fields = '' AS valid",
    )


def get_first_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid record with the lowest offset for each article in a validated batch."""
    fields = ", ".join(["kafka_offset", "valid", *schemas.MESSAGE.names])
    by_article = validated.filter("valid").groupBy("article_id")
    return by_article.agg(
        *to_aliased_columns(first=f"min_by(struct({fields}), kafka_offset)")
    ).select("first.*")


def to_bronze(validated: DataFrame, ingested_at: datetime) -> DataFrame:
    """Convert a batch's valid records to bronze rows.

    The payload is re-serialized with defaults filled in and unknown keys dropped.
    """
    batch_time = time_literal(ingested_at)
    messages = validated.filter("valid").selectExpr(
        "* EXCEPT (fetched_at)", f"coalesce(fetched_at, {batch_time}) AS fetched_at"
    )
    return messages.selectExpr(
        "article_id",
        f"{message_json()} AS payload",
        "kafka_offset",
        f"{batch_time} AS ingested_at",
    )

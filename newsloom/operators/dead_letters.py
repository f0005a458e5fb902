"""Dead letters: invalid records wrapped in an envelope with their source and error."""

from datetime import datetime

from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns, time_literal
from newsloom.functions.strict_json import field, to_json_object, decode_utf8_lenient
from newsloom.functions.times import format_iso_timestamp, parse_iso_time, utc_date
from newsloom.operators.messages import with_parsed_json


def to_dead_letters(validated: DataFrame, now: datetime) -> DataFrame:
    """Convert a validated batch's invalid records to dead-letter topic rows, keeping their keys.

    Records without a ``kafka_partition`` come from a single log and default to partition 0.
    """
    envelope = to_json_object(
        error="IF(bad_fields = 'json', 'unreadable: not one JSON object in UTF-8', "
        "'bad fields: ' || bad_fields)",
        source_topic="topic",
        source_partition=(
            "kafka_partition" if "kafka_partition" in validated.columns else "0"
        ),
        source_offset="kafka_offset",
        dead_lettered_at=format_iso_timestamp(time_literal(now)),
        original_value=f"coalesce({decode_utf8_lenient('record_value')}, '')",
    )
    return validated.filter("NOT valid").selectExpr(
        "kafka_offset AS dead_offset",
        "record_key",
        f"CAST({envelope} AS BINARY) AS record_value",
    )


def parse_envelopes(dead_letters: DataFrame) -> DataFrame:
    """Parse dead-letter envelopes into typed columns. Missing or malformed fields are null."""
    parsed = with_parsed_json(dead_letters).selectExpr(
        "*", "IF(_readable, _doc, NULL) AS envelope"
    )
    partition = f"try_cast({field('envelope', 'source_partition')} AS INT)"
    return parsed.selectExpr(
        "dead_offset",
        "record_key",
        f"{field('envelope', 'error')} AS error",
        f"{field('envelope', 'source_topic')} AS source_topic",
        f"coalesce({partition}, 0) AS source_partition",
        f"try_cast({field('envelope', 'source_offset')} AS BIGINT) AS source_offset",
        f"{parse_iso_time(field('envelope', 'dead_lettered_at'))} AS dead_lettered_at",
        f"{field('envelope', 'original_value')} AS original_value",
    )


def extract_original_records(dead_letters: DataFrame) -> DataFrame:
    """Extract source records from parsed dead letters, deduplicated by topic, partition and offset.

    The key and value come from a record's earliest dead letter; ``letters`` counts all of them.
    """
    traceable = dead_letters.filter(
        "source_topic IS NOT NULL AND source_offset IS NOT NULL"
    )
    grouped = traceable.groupBy(
        *to_aliased_columns(
            topic="source_topic",
            kafka_partition="source_partition",
            kafka_offset="source_offset",
        )
    )
    return grouped.agg(
        *to_aliased_columns(
            record_key="min_by(record_key, dead_offset)",
            record_value="CAST(min_by(original_value, dead_offset) AS BINARY)",
            letters="count(*)",
        )
    )


def count_errors_by_day(dead_letters: DataFrame) -> DataFrame:
    """Count parsed dead letters by UTC day and error kind (the text before the first colon)."""
    grouped = dead_letters.groupBy(
        *to_aliased_columns(
            letter_day=utc_date("dead_lettered_at"),
            error_kind="substring_index(error, ':', 1)",
        )
    )
    return grouped.agg(
        *to_aliased_columns(
            letters="count(*)",
            records="count(DISTINCT source_topic, source_partition, source_offset)",
            first_offset="min(source_offset)",
            last_offset="max(source_offset)",
        )
    )

"""Consumer queries: message validation, bronze ingestion and dead-letter handling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.functions.strict_json import decode_utf8_lenient
from newsloom.functions.times import parse_iso_time
from newsloom.operators.dead_letters import (
    count_errors_by_day,
    parse_envelopes,
    to_dead_letters,
)
from newsloom.operators.medallion import parse_payload
from newsloom.operators.messages import TIME_FIELDS, validate
from newsloom.plans import consumer
from newsloom.queries.export import Export
from newsloom.sources.dataset import AS_OF, read_table


def message_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each topic record and return its validity flag and invalid fields."""
    validated = validate(Export(spark, data_dir).to_parse("raw_topic"))
    return validated.select("kafka_offset", "valid", "bad_fields")


def topic_to_bronze(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Drain the topic into an empty store and return bronze with parsed payloads."""
    export = Export(spark, data_dir)
    store = export.store()
    consumer.drain_topic(export.raw_topic(), store, lambda: now)

    fields = {
        name: f"message.{name}"
        for name in schemas.MESSAGE.names
        if name != "article_id"
    }
    fields |= {name: parse_iso_time(fields[name]) for name in TIME_FIELDS}
    parsed = store.bronze.read().selectExpr(
        "*", f"{parse_payload('payload')} AS message"
    )
    return parsed.selectExpr(
        "kafka_offset",
        "article_id",
        *(f"{expr} AS {name}" for name, expr in fields.items()),
        "ingested_at",
    )


def dead_letters(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Quarantine invalid topic records and return the parsed dead-letter envelopes."""
    export = Export(spark, data_dir)
    envelopes = to_dead_letters(validate(export.to_parse("raw_topic")), now)
    return parse_envelopes(export.store().dead_letters.append(envelopes)).selectExpr(
        "source_offset",
        "source_topic",
        f"{decode_utf8_lenient('record_key')} AS record_key",
        "error",
        "dead_lettered_at",
        "original_value",
    )


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by day and error type."""
    return count_errors_by_day(
        parse_envelopes(read_table(spark, data_dir, "dead_topic"))
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Revalidate dead letters against current rules, ingest valid ones and return the outcomes."""
    export = Export(spark, data_dir)
    return consumer.replay_dead_letters(
        export.table("dead_topic"), export.store("bronze"), now
    )

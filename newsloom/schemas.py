"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


FEED_LISTS = build_schema(producer_id=LONG, feed_urls=STRING)

FEED_RESPONSES = build_schema(
    response_id=LONG,
    feed_url=STRING,
    polled_at=TIMESTAMP,
    attempt=INT,
    http_status=INT,
    wait_ms=INT,
    error_text=STRING,
    body=BINARY,
)

ENTRY = build_schema(
    guid=STRING,
    link=STRING,
    title=STRING,
    summary=STRING,
    published=STRING,
    updated=STRING,
)

PARSED_ENTRIES = build_schema(
    build_schema(entry_id=LONG, feed_url=STRING, fetched_at=TIMESTAMP), ENTRY
)

MESSAGE = build_schema(
    article_id=STRING,
    title=STRING,
    url=STRING,
    source=STRING,
    published=TIMESTAMP,
    content=STRING,
    fetched_at=TIMESTAMP,
)

TOPIC_RECORDS = build_schema(
    kafka_offset=LONG,
    topic=STRING,
    record_key=BINARY,
    record_value=BINARY,
    appended_at=TIMESTAMP,
)

DEAD_TOPIC = build_schema(dead_offset=LONG, record_key=BINARY, record_value=BINARY)

BRONZE = build_schema(
    article_id=STRING, payload=STRING, kafka_offset=LONG, ingested_at=TIMESTAMP
)

ARTICLE = build_schema(
    article_id=STRING,
    title=STRING,
    url=STRING,
    source=STRING,
    published=TIMESTAMP,
    fetched_at=TIMESTAMP,
    content_clean=STRING,
    ingested_at=TIMESTAMP,
)

# Store the retained record's offset so that a late load can be merged without rereading bronze.
SILVER = build_schema(ARTICLE, kafka_offset=LONG)

GOLD = build_schema(
    article_id=STRING,
    title=STRING,
    url=STRING,
    source_domain=STRING,
    published=TIMESTAMP,
    fetched_at=TIMESTAMP,
    content_clean=STRING,
    article_length=LONG,
    word_count=LONG,
    reading_time_min=INT,
    publish_hour=LONG,
)

MODEL_RESULT = build_schema(
    summary=STRING,
    importance=INT,
    category=STRING,
    keywords=ArrayType(STRING),
    sentiment=STRING,
    reason=STRING,
)

ENRICHMENTS = build_schema(
    build_schema(article_id=STRING), MODEL_RESULT, model=STRING, processed_at=TIMESTAMP
)

ENRICHMENT_WRITES = build_schema(build_schema(write_id=LONG), ENRICHMENTS)

MODEL_REPLIES = build_schema(
    article_id=STRING,
    model=STRING,
    call_no=INT,
    latency_ms=INT,
    reply=STRING,
    error_text=STRING,
)

RUNS = build_schema(
    run_at=TIMESTAMP,
    fetched=INT,
    published=INT,
    new_articles=INT,
    ai_calls=INT,
    failures=INT,
    duration_s=DOUBLE,
)

# The store's run log uses 64-bit counters: one catch-up cycle can ingest billions of messages.
RUN_LOG = build_schema(
    run_at=TIMESTAMP,
    fetched=LONG,
    published=LONG,
    new_articles=LONG,
    ai_calls=LONG,
    failures=INT,
    duration_s=DOUBLE,
)

SEARCH_TERMS = build_schema(term_id=LONG, term=STRING)

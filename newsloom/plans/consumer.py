"""Topic consumer that writes valid records to bronze and invalid ones to the dead-letter table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from newsloom.clock import Clock, utc_now
from newsloom.operators.dead_letters import (
    parse_envelopes,
    extract_original_records,
    to_dead_letters,
)
from newsloom.operators.messages import to_bronze, validate
from newsloom.operators.skew import repartition_small_scan, salted_lookup
from newsloom.session import materialize, materialize_with_metrics
from newsloom.sources.store import Store
from newsloom.sources.topics import Topic
from newsloom.streaming.runner import run_stream

log = logging.getLogger(__name__)

# Jobs that ingest the raw topic into a store share a checkpoint, so each resumes from the last.
CONSUMER = "consumer"


class Landed(NamedTuple):
    """Counts of records routed to bronze and to the dead-letter table."""

    messages: int = 0
    dead_letters: int = 0


def ingest_batch(
    records: DataFrame,
    store: Store,
    now: datetime,
    batch_label: str = "",
    dead_topic: Topic | None = None,
) -> Landed:
    """Validate a batch once and write bronze rows and dead letters, idempotently per label.

    Dead letters are also published to ``dead_topic``, if given, with at-least-once delivery.
    """
    # Only dead letters need the raw bytes; keeping them all would double the materialized size.
    validated = validate(repartition_small_scan(records)).selectExpr(
        "* EXCEPT (record_value)", "IF(valid, NULL, record_value) AS record_value"
    )
    validated, metrics = materialize_with_metrics(
        validated, messages="count_if(valid)", dead_letters="count_if(NOT valid)"
    )
    counts = Landed(**metrics)
    if counts.messages:
        store.bronze.append(to_bronze(validated, now), batch_label)
    if counts.dead_letters:
        dead_letters = store.dead_letters.append(
            to_dead_letters(validated, now), batch_label
        )
        if dead_topic:
            dead_topic.publish(dead_letters)
    log.info("landed messages=%d dead_letters=%d", *counts)
    return counts


def drain_topic(
    topic: Topic, store: Store, clock: Clock = utc_now, dead_topic: Topic | None = None
) -> Landed:
    """Ingest all records available in the topic since the store's last checkpoint.

    Spark commits offsets only after both writes, so a crash between them loses no data.
    """
    batch_counts = [Landed()]
    run_stream(
        topic.stream(),
        lambda records, batch_label: batch_counts.append(
            ingest_batch(records, store, clock(), batch_label, dead_topic)
        ),
        store.position(CONSUMER),
    )
    return Landed(*map(sum, zip(*batch_counts, strict=True)))


def replay_dead_letters(
    dead_topic: DataFrame, store: Store, now: datetime
) -> DataFrame:
    """Revalidate dead-lettered records and ingest those that now pass, with their original offsets.

    Invalid records stay in the dead-letter table. Records already in the target table are skipped,
    so replays are idempotent. Returns each record's ``outcome``: ``invalid``, ``known`` if the
    article was already in bronze, or otherwise ``recovered``.
    """
    validated = materialize(
        validate(extract_original_records(parse_envelopes(dead_topic)))
    )
    bronze = store.bronze.read()

    dedup_keys = ["kafka_offset", "article_id"]
    store.bronze.append(
        to_bronze(validated, now).join(
            bronze.select(*dedup_keys).distinct(), dedup_keys, "left_anti"
        )
    )
    quarantined = extract_original_records(parse_envelopes(store.dead_letters.read()))
    new_records = validated.join(
        quarantined, ["topic", "kafka_partition", "kafka_offset"], "left_anti"
    )
    store.dead_letters.append(to_dead_letters(new_records, now))

    existing_articles = bronze.selectExpr("article_id", "true AS known").distinct()
    outcomes = salted_lookup(
        validated, existing_articles, ["article_id"], "kafka_offset", "left"
    )
    return outcomes.selectExpr(
        "topic AS source_topic",
        "kafka_offset AS source_offset",
        "IF(valid, IF(known, 'known', 'recovered'), 'invalid') AS outcome",
        "IF(valid, article_id, NULL) AS article_id",
        "IF(valid, title, NULL) AS title",
        "letters",
    )

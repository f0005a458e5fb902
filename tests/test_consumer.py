import json
from dataclasses import replace

import pytest

from newsloom import schemas
from newsloom.operators.dead_letters import count_errors_by_day, parse_envelopes
from newsloom.operators.messages import validate
from newsloom.plans import consumer
from newsloom.queries import landing
from newsloom.sources.dataset import AS_OF
from newsloom.sources.tables import create_local_df
from newsloom.sources.topics import FolderTopic
from tests.support import (
    START,
    read_exported_rows,
    message,
    make_topic_record,
    rows,
    run_sql,
    collect_tuples,
)

# Pairs of (record value, expected invalid fields). Most records are intentionally malformed.
VALIDATION_CASES = [
    (message(), ""),
    (f" \n{message(title='', published=None, content='', extra={'title': 5})}\t", ""),
    (message(published="2026-07-14 10:00:00.1234567890+02:00"), ""),
    (message(title=...), "title"),
    (message(title=..., Title="t"), "title"),
    (
        message(title=5, url=None, article_id=True, source={}),
        "article_id,source,title,url",
    ),
    (message(content=None, fetched_at=None), "content,fetched_at"),
    (
        message(published="2026-02-30T00:00:00Z", fetched_at="2026"),
        "fetched_at,published",
    ),
    (message(published=""), "published"),
    (message(published=["2026-07-14T10:00:00Z"]), "published"),
    (message()[:-1], "json"),
    (message() + " ok", "json"),
    (message() * 2, "json"),
    (f"{message()},{message()}", "json"),
    (message() + ",0]", "json"),
    (message() + "]", "json"),
    (f"[{message()}]", "json"),
    (message().replace('"', "'"), "json"),
    (message(extra=float("nan")), "json"),
    (message(title="a b").replace("a b", "a\nb"), "json"),
    ("\ufeff" + message(), "json"),
    (message(title="?").encode().replace(b"?", b"\xff"), "json"),
    ("null", "json"),
    ('"text"', "json"),
    ("", "json"),
    (None, "json"),
]


def make_records_df(spark, *values, first=0):
    records = [
        make_topic_record(offset, value) for offset, value in enumerate(values, first)
    ]
    return create_local_df(spark, records, schemas.TOPIC_RECORDS)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_validate_reports_invalid_fields_per_record(spark):
    validated_df = validate(
        make_records_df(spark, *(value for value, _ in VALIDATION_CASES))
    )
    assert collect_tuples(validated_df, "kafka_offset", "bad_fields", "valid") == [
        (offset, fields, not fields)
        for offset, (_, fields) in enumerate(VALIDATION_CASES)
    ]


def test_bronze_keeps_duplicates_and_fills_payload_defaults(spark, store):
    batch_df = make_records_df(
        spark, message("a", lang="xx"), message("a"), message("b"), first=42
    )
    assert consumer.ingest_batch(batch_df, store, START) == (3, 0)
    bronze_rows = collect_tuples(
        store.bronze.read(), "kafka_offset", "article_id", "ingested_at", "payload"
    )
    assert [row[:3] for row in bronze_rows] == [
        (42, "a", START),
        (43, "a", START),
        (44, "b", START),
    ]
    assert json.loads(bronze_rows[0][3]) == json.loads(
        message("a", published=None, content="", fetched_at="2026-06-28T12:00:00Z")
    )


def test_drain_resumes_from_checkpoint(spark, store, topic):
    assert consumer.drain_topic(topic, store) == (0, 0)
    topic.publish(make_records_df(spark, "junk", None))
    assert consumer.drain_topic(topic, store) == (0, 2)
    assert consumer.drain_topic(topic, store) == (0, 0)
    topic.publish(make_records_df(spark, message(), "junk"))
    assert consumer.drain_topic(topic, store) == (1, 1)
    assert (store.bronze.read().count(), store.dead_letters.read().count()) == (1, 3)


def test_ingestion_is_exactly_once_after_crash_between_writes(
    spark, store, topic, monkeypatch
):
    topic.publish(make_records_df(spark, message(), "junk"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(store.dead_letters, "append", lambda *_: 1 / 0)
        consumer.drain_topic(topic, store)
    assert (store.bronze.read().count(), store.dead_letters.read().count()) == (1, 0)
    consumer.drain_topic(topic, store)
    assert (store.bronze.read().count(), store.dead_letters.read().count()) == (1, 1)


def test_dead_letters_from_export_preserve_original_record(spark, data_dir):
    validation_results = run_sql(data_dir, "message_validate").to_pylist()
    invalid_offsets = {
        row["kafka_offset"] for row in validation_results if not row["valid"]
    }
    dead_letters_df = landing.dead_letters(spark, data_dir)
    assert collect_tuples(
        dead_letters_df.filter("error != ''").drop("error")
    ) == sorted(
        (
            row["kafka_offset"],
            row["topic"],
            (
                None
                if row["record_key"] is None
                else row["record_key"].decode(errors="replace")
            ),
            AS_OF,
            (row["record_value"] or b"").decode(errors="replace"),
        )
        for row in read_exported_rows(data_dir, "raw_topic")
        if row["kafka_offset"] in invalid_offsets
    )


def make_dead_topic_df(spark, *envelopes):
    values = (e if isinstance(e, bytes) else json.dumps(e).encode() for e in envelopes)
    records = [
        {"dead_offset": n, "record_value": value} for n, value in enumerate(values)
    ]
    return create_local_df(spark, records, schemas.DEAD_TOPIC)


def test_malformed_envelopes_are_grouped_separately(spark):
    base_envelope = {
        "error": "bad: x: y",
        "dead_lettered_at": "2026-06-01T23:30:00-02:00",
    }
    dead_letters_df = make_dead_topic_df(
        spark,
        {**base_envelope, "source_topic": "t", "source_offset": 5},
        {**base_envelope, "source_topic": "t", "source_offset": 5},
        {**base_envelope, "source_offset": 9},
        b"\xff",
        {"source_offset": "soon", "dead_lettered_at": "today"},
    )
    report_df = count_errors_by_day(parse_envelopes(dead_letters_df))
    assert collect_tuples(report_df, "string(letter_day)", "* EXCEPT (letter_day)") == [
        (None, None, 2, 0, None, None),
        ("2026-06-02", "bad", 3, 1, 5, 9),
    ]


def test_dead_letter_replay_is_idempotent(spark, store):
    consumer.ingest_batch(
        make_records_df(spark, message("old"), first=100), store, START
    )
    originals = [
        (1, message("new")),
        (1, "junk"),
        (2, message("old")),
        (3, "junk"),
        (4, None),
    ]
    dead_letters_df = make_dead_topic_df(
        spark,
        *(
            {"source_topic": "t", "source_offset": n, "original_value": v}
            for n, v in originals
        ),
        {"original_value": message("untraceable")},
    )
    outcomes_df = consumer.replay_dead_letters(dead_letters_df, store, START)
    consumer.replay_dead_letters(dead_letters_df, store, START)

    assert collect_tuples(
        outcomes_df, "source_offset", "outcome", "article_id", "letters"
    ) == [
        (1, "recovered", "new", 2),
        (2, "known", "old", 1),
        (3, "invalid", None, 1),
        (4, "invalid", None, 1),
    ]
    assert collect_tuples(store.bronze.read(), "kafka_offset") == [(1,), (2,), (100,)]
    quarantined = rows(parse_envelopes(store.dead_letters.read()))
    assert sorted(row["source_offset"] for row in quarantined) == [3, 4]


def test_replay_keeps_records_with_same_offset_in_different_partitions(
    spark, store, topic
):
    invalid_df = make_records_df(spark, "junk").selectExpr(
        "*", "explode(array(0, 1)) AS kafka_partition"
    )
    consumer.ingest_batch(invalid_df, store, START, dead_topic=topic)
    assert collect_tuples(topic.read(), "record_value") == collect_tuples(
        store.dead_letters.read(), "record_value"
    )
    outcomes_df = consumer.replay_dead_letters(store.dead_letters.read(), store, START)
    assert collect_tuples(outcomes_df, "outcome", "letters") == [("invalid", 1)] * 2
    assert store.dead_letters.read().count() == 2


def test_batch_limit_splits_input_without_dropping_records(spark, store, topic):
    for article_id in "abc":
        topic.publish(make_records_df(spark, message(article_id)))
    assert consumer.drain_topic(replace(topic, files_per_batch=1), store) == (3, 0)
    assert len(store.bronze.writes()) == 3
    assert consumer.drain_topic(topic, store) == (0, 0)

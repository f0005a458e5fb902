"""Helpers for building test inputs and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest

from newsloom import schemas
from newsloom.operators.failover import Failover
from newsloom.queries import sql
from newsloom.sources.dataset import TABLE_SCHEMAS, table_path
from newsloom.sources.providers import RecordedProvider
from newsloom.sources.tables import create_local_df

START = datetime(2026, 6, 28, 12, 0, tzinfo=UTC)


def at(minutes=0, **kwargs):
    return START + timedelta(minutes=minutes, **kwargs)


def rows(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given column expressions (all columns by default) as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted((tuple(row.values()) for row in rows(selected_df)), key=_sort_key)


def _sort_key(values):
    return [(value is not None, value) for value in values]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring order, with a tolerance for floats."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = list(actual[0])

    def sort_rows(records):
        return sorted(records, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }


def read_exported_rows(data_dir, table_name):
    """Read an exported table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, query_name):
    """Run the named DuckDB query and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.register(table, pq.read_table(table_path(data_dir, table)))
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def message(article_id="a", **fields):
    """Build a JSON message with valid defaults; pass ``...`` to omit a field."""
    values = {
        "article_id": article_id,
        "title": "t",
        "url": "u",
        "source": "s",
        **fields,
    }
    return json.dumps(
        {name: value for name, value in values.items() if value is not ...}
    )


def make_topic_record(offset, value, **fields):
    value = value.encode() if isinstance(value, str) else value
    defaults = {"topic": "news.raw", "record_key": b"key", "appended_at": START}
    return {"kafka_offset": offset, "record_value": value, **defaults, **fields}


def make_bronze_row(article_id, offset, minutes=0, **fields):
    return {
        "article_id": article_id,
        "payload": message(article_id, **fields),
        "kafka_offset": offset,
        "ingested_at": at(minutes),
    }


def result(**fields):
    """Build a model result with valid defaults; pass ``...`` to omit a field."""
    values = {
        "summary": "s",
        "importance": 5,
        "category": "tech",
        "keywords": ["k1", "k2"],
        "sentiment": "neutral",
        "reason": "r",
        **fields,
    }
    return {name: value for name, value in values.items() if value is not ...}


def enrichment(article_id, **fields):
    return {
        "article_id": article_id,
        "model": "m",
        "processed_at": START,
        **result(**fields),
    }


def reply(**fields):
    return json.dumps(result(**fields))


# Synthetic provider responses, keyed by outcome.
MODEL_RESPONSES = {
    "ok": {"reply": reply()},
    "invalid": {"reply": reply(importance=11)},
    "quota": {"error_text": "Daily QUOTA used up"},
    "error": {"error_text": "429 slow down"},
}


def make_recorded_failover(spark, scripts, models="AB", attempts=3):
    """Build a Failover whose providers replay each article's scripted responses in order.

    A script lists model and outcome pairs, such as ``"A quota, B ok"``.
    """
    replies = []
    for article_id, script in scripts.items():
        call_counts = Counter()
        for model, outcome in map(str.split, filter(None, script.split(", "))):
            call_counts[model] += 1
            call = {
                "article_id": article_id,
                "model": model,
                "call_no": call_counts[model],
            }
            replies += [call | MODEL_RESPONSES[outcome]] * 2
    replies_df = create_local_df(spark, replies, schemas.MODEL_REPLIES)
    return Failover([RecordedProvider(model, replies_df) for model in models], attempts)

import hashlib
import random
import re
import time
from datetime import UTC, datetime

import pytest

from newsloom import schemas
from newsloom.functions import display, identity, text, times
from newsloom.functions.expressions import text_literal, time_literal
from newsloom.functions.markup import decode_entities, sanitize_html
from newsloom.operators.feeds import to_messages
from newsloom.operators.messages import to_records, validate
from newsloom.sources.tables import create_local_df
from tests.support import rows


def utc_datetime(*args):
    return datetime(*args, tzinfo=UTC)


def assert_expression_results(spark, expression, cases, data_type=schemas.STRING):
    """Assert that ``expression`` maps each key of ``cases``, passed as column ``x``, to its value."""
    input_df = create_local_df(
        spark, [{"x": value} for value in cases], schemas.build_schema(x=data_type)
    )
    if isinstance(expression, str):
        result_df = input_df.selectExpr("x", f"{expression} AS y")
    else:
        result_df = input_df.select("x", expression.alias("y"))
    assert {row["x"]: row["y"] for row in rows(result_df)} == cases


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "a\nb", "100%\\_", "🚨"]
)
def test_text_literal_round_trips_special_characters(spark, value):
    assert spark.range(1).selectExpr(text_literal(value)).first()[0] == value


def test_time_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        time_literal(datetime(2026, 1, 1))


def test_strip_markup_replaces_tags_with_spaces_and_trims_only_spaces(spark):
    cases = {
        None: "",
        "<p>a</p><p>b</p>": "a  b",
        "<a\nhref='x'>link</a>": "link",
        "\u00a0\u3000 text\u2003": "text",
        "\ttext\n": "\ttext\n",
        "1 < 2": "1 < 2",
        "<script>var a</script>&amp;": "var a &amp;",
    }
    assert_expression_results(spark, text.strip_markup("x"), cases)


def test_word_count_splits_on_ascii_spaces_only(spark):
    assert_expression_results(
        spark, text.word_count("x"), {"": 1, "a  b": 3, "a\nb\tc\u00a0d": 1, "é ü": 2}
    )


def test_reading_time_is_rounded_up(spark):
    assert_expression_results(
        spark,
        text.reading_minutes("x"),
        {1: 1, 200: 1, 201: 2, 20000: 100},
        schemas.LONG,
    )


def test_wildcard_matching_agrees_with_equivalent_regex(spark):
    random_choices = random.Random(1).choices
    pairs = [
        {
            "text": "".join(random_choices("ab\\.(\n🚨", k=7)),
            "term": "".join(random_choices("aab%%_\\.(🚨", k=3)),
        }
        for _ in range(600)
    ]
    input_df = create_local_df(
        spark, pairs, schemas.build_schema(text=schemas.STRING, term=schemas.STRING)
    )
    for row in rows(
        input_df.selectExpr("*", f"{text.matches_wildcards('text', 'term')} AS found")
    ):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(c, re.escape(c)) for c in row["term"]
        )
        assert row["found"] == bool(re.search(pattern, row["text"], re.DOTALL)), row


def test_wildcard_matching_avoids_catastrophic_backtracking(spark):
    term = text_literal("e%" * 12 + "z")
    assert_expression_results(
        spark, text.matches_wildcards("x", term), {"e" * 200_000: False}
    )


def test_parse_iso_time(spark):
    cases = {
        "2026-07-14T10:00:00Z": utc_datetime(2026, 7, 14, 10),
        "2026-07-14 10:00:00": utc_datetime(2026, 7, 14, 10),
        "2026-07-14T10:00:00-05:30": utc_datetime(2026, 7, 14, 15, 30),
        "2026-07-14T10:00:00+0200": utc_datetime(2026, 7, 14, 8),
        "2026-07-14T10:00:00.1234569Z": utc_datetime(2026, 7, 14, 10, 0, 0, 123456),
        "1066-10-14T09:00:00Z": utc_datetime(1066, 10, 14, 9),
        "2026-02-30T10:00:00Z": None,
        "2026-07-14T24:00:00Z": None,
        "2026-07-14T10:00:00Z\n": None,
        "2026": None,
        "unknown": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, times.parse_iso_time("x"), cases)


def test_parse_feed_time(spark):
    cases = {
        "Tue, 14 Jul 2026 10:00:00 EST": utc_datetime(2026, 7, 14, 15),
        "Fri, 14 jan 2026 10:00 pdt": utc_datetime(2026, 1, 14, 17),
        "\n 4 Jul 2026 10:00:05 +0530\u00a0": utc_datetime(2026, 7, 4, 4, 30, 5),
        "04 JUL 2026 10:00:00 UT": utc_datetime(2026, 7, 4, 10),
        "Saturday 4 July 2026 10:00 Z": utc_datetime(2026, 7, 4, 10),
        "2026-07-14": utc_datetime(2026, 7, 14),
        "2026-07-14t10:00:00.999z": utc_datetime(2026, 7, 14, 10),
        "1969-12-31T23:59:59.9+00:00": utc_datetime(1969, 12, 31, 23, 59, 59),
        "31 Feb 2026 10:00:00 GMT": None,
        "14 Jul 2026 10:00:00 MARS": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    assert_expression_results(
        spark, times.parse_feed_time(times.normalize_feed_time("x")), cases
    )


def test_timestamps_are_formatted_in_utc_during_session_timezone_dst_gap(spark):
    cases = {
        utc_datetime(2026, 3, 8, 2, 30, 0, 120000): "2026-03-08T02:30:00.120000Z",
        utc_datetime(2026, 6, 28, 9, 5): "2026-06-28T09:05:00Z",
        utc_datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001Z",
        None: None,
    }
    assert_expression_results(
        spark, times.format_iso_timestamp("x"), cases, schemas.TIMESTAMP
    )
    display_cases = {
        utc_datetime(2026, 3, 8, 2, 30, 59): "2026-03-08 02:30",
        None: "????-??-?? --:--",
    }
    assert_expression_results(
        spark, display.format_timestamp_minutes("x"), display_cases, schemas.TIMESTAMP
    )


def test_extract_source_name(spark):
    cases = {
        "https://www.feeds.a.example/rss": "a.example",
        "https://feeds.www.a.example?x": "www.a.example",
        "http://WWW.a.example:81/a b#c": "WWW.a.example:81",
        "https://www.www.a.example": "www.a.example",
        "a.example/rss?via=https://b.example": "",
    }
    assert_expression_results(spark, identity.extract_source_name("x"), cases)


@pytest.mark.parametrize(
    ("guid", "link", "published", "minted_from"),
    [
        ("'g'", "'https://x/a'", "NULL", "g"),
        ("' '", "'https://x/a'", "NULL", " "),
        ("''", "'https://x/a'", "'2026-07-14 10:00:00'", "https://x/a"),
        ("NULL", "NULL", "'2026-07-14 10:00:00'", "s|None|2026-07-14 10:00:00+00:00"),
        ("''", "''", "NULL", "s||"),
    ],
)
def test_article_id_falls_back_from_guid_to_link_to_composite_key(
    spark, guid, link, published, minted_from
):
    actual_id = (
        spark.range(1)
        .selectExpr(identity.article_id(guid, link, "'s'", published))
        .first()[0]
    )
    assert actual_id == hashlib.sha256(minted_from.encode()).hexdigest()


def test_entities_are_decoded_once(spark):
    cases = {
        "&amp;amp;": "&amp;",
        "&copy 2026 &#150; &#x41;": "© 2026 – A",
        "&zzq; Q&A": "&zzq; Q&A",
        "plain": "plain",
        "": "",
        None: None,
    }
    assert_expression_results(spark, decode_entities("x"), cases)


def test_sanitize_html_preserves_formatting_and_removes_unsafe_content(spark):
    # These XSS payloads are synthetic test data.
    cases = {
        '<p onclick="x()">a <b>b</b></p>': "<p>a <b>b</b></p>",
        "a<script>alert(1)</script>b<style>p{}</style>": "ab",
        '<a href="java&#115;cript:x()" title="t">l</a>': '<a title="t">l</a>',
        '<img src="https://a.example/i?a=1&b=2"/>': '<img src="https://a.example/i?a=1&amp;b=2">',
        "<iframe src=x></iframe>1 < 2": "1 &lt; 2",
        "<<script>x</script>script>": "&lt;script&gt;",
        "<![odd[ x": "&lt;![odd[ x",
        None: None,
    }
    assert_expression_results(spark, sanitize_html("x"), cases)


def test_strip_markup_handles_unclosed_angle_brackets_in_linear_time(spark):
    malformed_html = "a < " * 250_000
    start_time = time.monotonic()
    assert_expression_results(
        spark, text.strip_markup("x"), {f"<p>{malformed_html}": malformed_html.strip()}
    )
    assert time.monotonic() - start_time < 30


def test_out_of_range_timestamp_parses_as_null_without_invalidating_record(spark):
    overflow_time = "Fri, 31 Dec 9999 23:59:59 EST"
    dates = [
        (overflow_time, None),
        (overflow_time, "2026-01-02"),
        ("0001-01-01T00:00:00+01:00", overflow_time),
    ]
    entries = [
        {
            "feed_url": "http://a.test",
            "fetched_at": utc_datetime(2026, 1, 3),
            "published": p,
            "updated": u,
        }
        for p, u in dates
    ]
    records_df = to_records(
        to_messages(create_local_df(spark, entries, schemas.PARSED_ENTRIES), [])
    )
    validated_rows = rows(
        validate(records_df.selectExpr("binary(record_value) AS record_value"))
    )
    assert all(row["valid"] for row in validated_rows)
    assert [row["published"] for row in validated_rows] == [
        None,
        utc_datetime(2026, 1, 2),
        None,
    ]

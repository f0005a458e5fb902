import json
import sys

import pytest

from newsloom import schemas
from newsloom.functions import feed_xml
from newsloom.operators import feeds
from newsloom.operators.messages import validate
from newsloom.queries import feeds as queries
from newsloom.settings import RetryPolicy
from newsloom.sources.tables import create_local_df
from tests import plain_feeds
from tests.support import (
    START,
    assert_same_rows,
    read_exported_rows,
    rows,
    run_sql,
    collect_tuples,
)


def rss(*items, head=""):
    return f"{head}<rss><channel>{''.join(f'<item>{i}</item>' for i in items)}</channel></rss>"


def parse_feed(spark, body, salvage=False):
    body = body.encode() if isinstance(body, str) else body
    df = create_local_df(
        spark, [{"body": body}], schemas.build_schema(body=schemas.BINARY)
    )
    return rows(feeds.parse_documents(df, salvage))[0]


def non_null_entry_fields(document):
    return [
        {k: v for k, v in entry.items() if v is not None}
        for entry in document["entries"]
    ]


def test_listings_drop_blanks_and_keep_duplicates(spark):
    feed_lists = [{"producer_id": 1, "feed_urls": " http://a/,,\u00a0,\nhttp://a/ ,b"}]
    feed_lists += [{"producer_id": 2}]
    assert collect_tuples(
        feeds.listings(create_local_df(spark, feed_lists, schemas.FEED_LISTS))
    ) == [
        (1, 0, "http://a/", "a"),
        (1, 1, "http://a/", "a"),
        (1, 2, "b", ""),
    ]


def test_polls_follow_the_retry_policy(spark):
    attempts = [
        ("at once", 1, 200, 10_000),
        ("at once", 2, 200, 1),
        ("slow", 1, 200, 10_001),
        ("slow", 3, 399, 5),
        ("logged twice", 1, 500, 1),
        ("logged twice", 1, 200, 1),
        ("too late", 5, 200, 1),
        ("too late", 0, 200, 1),
        ("silent", 1, 200, None),
    ]
    fields = ("feed_url", "attempt", "http_status", "wait_ms")
    responses = [
        {
            "response_id": response_id,
            "polled_at": START,
            **dict(zip(fields, attempt, strict=True)),
        }
        for response_id, attempt in enumerate(attempts)
    ]
    responses_df = create_local_df(spark, responses, schemas.FEED_RESPONSES)
    assert collect_tuples(
        feeds.resolve_poll_outcomes(responses_df).drop("polled_at")
    ) == [
        ("at once", "fetched", 1, 0, 0, 0),
        ("logged twice", "skipped", 4, 7, None, None),
        ("silent", "skipped", 4, 7, None, None),
        ("slow", "fetched", 3, 3, 3, 0),
        ("too late", "skipped", 4, 7, None, None),
    ]
    lenient_df = feeds.resolve_poll_outcomes(
        responses_df, RetryPolicy(attempts=8, timeout_s=11)
    )
    assert collect_tuples(
        lenient_df.filter("feed_url > 'm'"), "feed_url", "attempts", "backoff_s"
    ) == [
        ("silent", 8, 91),
        ("slow", 1, 0),
        ("too late", 5, 15),
    ]


def test_parses_rss_fields_with_fallbacks(spark):
    document = rss(
        "<title> a&nbsp;&amp;amp; <![CDATA[&nbsp;<b>]]>&nbsp;</title><title>second</title>",
        "<guid>g</guid><content:encoded>full</content:encoded><dc:date>d</dc:date>",
        '<guid isPermaLink="false">g</guid><description/><content:encoded>x</content:encoded>',
        '<media:title>other</media:title><atom:link href="x"/><link>l</link><pubDate>p</pubDate>',
        "<source><title>nested</title></source>",
    )
    assert non_null_entry_fields(parse_feed(spark, document)) == [
        {"title": "a\u00a0&amp; &nbsp;<b>"},
        {"guid": "g", "link": "g", "summary": "full", "updated": "d"},
        {"guid": "g", "summary": ""},
        {"link": "l", "published": "p"},
        {},
    ]


def test_parses_atom_fields_with_any_namespace_prefix(spark):
    document = """<a:feed xmlns:a="urn:anything">
        <a:entry><a:id>i</a:id><a:link rel="enclosure" href="e"/><a:link href="caf&eacute;"/>
                 <a:content>c</a:content><a:updated>u</a:updated></a:entry>
        <a:entry><a:id>i</a:id><a:link rel="self" href="s"/><a:summary>s</a:summary></a:entry>
    </a:feed>"""
    assert non_null_entry_fields(parse_feed(spark, document)) == [
        {"guid": "i", "link": "café", "summary": "c", "updated": "u"},
        {"guid": "i", "link": "i", "summary": "s"},
    ]


@pytest.mark.parametrize(
    ("declared", "codec"),
    [
        ("ISO-8859-1", "latin-1"),
        ("UTF-8", "utf-8-sig"),
        ("UTF-16", "utf-16"),
        ("GB18030", "gb18030"),
    ],
)
def test_declared_encodings(spark, declared, codec):
    document = rss(
        "<title>über</title>", head=f'<?xml version="1.0" encoding="{declared}"?>'
    )
    assert non_null_entry_fields(parse_feed(spark, document.encode(codec))) == [
        {"title": "über"}
    ]


# Deliberately malformed documents, each paired with its recoverable entries.
MALFORMED_FEEDS = {
    "cut off": (
        rss("<title>a</title>", "<link>b</link><title>cut here")[:-23],
        [{"title": "a"}, {"link": "b"}],
    ),
    "cut off before any identity": (
        rss("<title>a</title>", "<title>b</title><link>http://cut")[:-23],
        [{"title": "a"}],
    ),
    "stray markup": (
        rss("<title>Q&A: 1 < 2 &zzq;\x0b</title>"),
        [{"title": "Q&A: 1 < 2 &zzq;"}],
    ),
    "unclosed tag": (
        rss("<link>a</link><description><br></description>", "<title>b</title>"),
        [{"link": "a"}, {"title": "b"}],
    ),
    "wrong encoding": (
        rss("<title>é</title>").encode("latin-1"),
        [{"title": "\ufffd"}],
    ),
    "unknown encoding": (
        rss("<title>a</title>", head='\ufeff<?xml version="1.0" encoding="klingon"?>'),
        [{"title": "a"}],
    ),
    "entry inside CDATA": (
        rss("<title><![CDATA[<item>]]>&</title>"),
        [{"title": "<item>&"}],
    ),
    "web page": ("<html><body>Please accept cookies</body></html>", []),
    "empty": ("", []),
    "missing": (None, []),
}


@pytest.mark.parametrize("damage", MALFORMED_FEEDS)
def test_malformed_documents_are_reported_and_recoverable(spark, damage):
    body, expected_entries = MALFORMED_FEEDS[damage]
    strict_result = parse_feed(spark, body)
    assert strict_result["problem"] and strict_result["entries"] == []
    assert (
        non_null_entry_fields(parse_feed(spark, body, salvage=True)) == expected_entries
    )


def test_truncation_at_any_offset_recovers_only_intact_fields(spark):
    full_body = rss(
        *(f"<guid>g{n}</guid><title><![CDATA[tü{n}]]></title>" for n in range(3))
    ).encode()
    original_entries = non_null_entry_fields(parse_feed(spark, full_body))
    truncated_rows = [
        {"cut": offset, "body": full_body[:offset]} for offset in range(len(full_body))
    ]
    truncated_df = create_local_df(
        spark,
        truncated_rows,
        schemas.build_schema(cut=schemas.INT, body=schemas.BINARY),
    )
    for document in rows(feeds.parse_documents(truncated_df, salvage=True)):
        recovered, num_complete = non_null_entry_fields(document), full_body[
            : document["cut"]
        ].count(b"</item>")
        assert recovered[:num_complete] == original_entries[:num_complete]
        assert all(
            a.items() <= b.items()
            for a, b in zip(recovered, original_entries, strict=False)
        )


def test_feed_entries_match_reference(spark, data_dir):
    expected = [
        {"response_id": response["response_id"], "entry_no": entry_no, **entry}
        for response in read_exported_rows(data_dir, "feed_responses")
        if response["http_status"] is not None and response["http_status"] < 400
        for entry_no, entry in enumerate(plain_feeds.parse_document(response["body"]))
    ]
    assert_same_rows(rows(queries.feed_entries(spark, data_dir)), expected)

    recovered = rows(queries.feed_recover_malformed(spark, data_dir))
    assert recovered
    assert {row["response_id"] for row in recovered}.isdisjoint(
        e["response_id"] for e in expected
    )
    assert not any("<script" in (row["summary"] or "") for row in recovered)


def test_entry_messages_and_preview_match_reference(spark, data_dir):
    expected = [
        {"entry_id": e["entry_id"], **m}
        for e, m in plain_feeds.entry_messages(data_dir)
    ]
    assert_same_rows(rows(queries.entry_messages(spark, data_dir)), expected)

    expected.sort(key=lambda m: (m["article_id"], m["entry_id"]))
    expected.sort(key=lambda m: m["published"] or m["fetched_at"], reverse=True)
    preview_df = queries.feed_preview(spark, data_dir)
    assert collect_tuples(preview_df, "pos", "entry_id", "title", "short_id") == [
        (pos, m["entry_id"], m["title"], m["article_id"][:12])
        for pos, m in enumerate(expected[:15], 1)
    ]


def test_topic_records_round_trip_as_compact_json(spark, data_dir):
    def to_compact_json(message):
        return json.dumps(
            message,
            ensure_ascii=False,
            separators=(",", ":"),
            default=lambda timestamp: timestamp.isoformat().replace("+00:00", "Z"),
        )

    messages = plain_feeds.entry_messages(data_dir)
    records_df = queries.topic_records(spark, data_dir)
    assert collect_tuples(records_df) == sorted(
        (entry["entry_id"], message["article_id"], to_compact_json(message))
        for entry, message in messages
    )
    parsed_df = validate(records_df).filter("valid").select(*schemas.MESSAGE.names)
    assert_same_rows(rows(parsed_df), [message for _, message in messages])


def test_feed_health_matches_reference(spark, data_dir):
    bodies = {
        row["response_id"]: row["body"]
        for row in read_exported_rows(data_dir, "feed_responses")
    }
    listed_urls = run_sql(data_dir, "feed_sources")["feed_url"].to_pylist()
    all_polls = run_sql(data_dir, "feed_fetch").to_pylist()
    expected = []
    for url in {*listed_urls, *(poll["feed_url"] for poll in all_polls)}:
        polls = [poll for poll in all_polls if poll["feed_url"] == url]
        fetched = [poll for poll in polls if poll["outcome"] == "fetched"]
        entry_counts = [
            len(plain_feeds.parse_document(bodies[poll["response_id"]]))
            for poll in fetched
        ]
        expected.append(
            {
                "feed_url": url,
                "listings": listed_urls.count(url),
                "polls": len(polls),
                "skipped": len(polls) - len(fetched),
                "retries": sum(poll["attempts"] - 1 for poll in polls),
                "entries": sum(entry_counts),
                "barren": entry_counts.count(0),
                "last_fetched_at": max(
                    (poll["polled_at"] for poll in fetched), default=None
                ),
            }
        )
    assert_same_rows(rows(queries.feed_health(spark, data_dir)), expected)


def test_large_batch_keeps_few_parsed_documents_in_memory(spark, monkeypatch):
    shared_entries = []

    def count_live_documents(body, salvage):
        """Return a stub document reporting live documents via the refcount of a shared list."""
        return {
            "problem": str(sys.getrefcount(shared_entries)),
            "entries": shared_entries,
        }

    monkeypatch.setattr(feed_xml, "_document", count_live_documents)
    bodies_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "binary(repeat('x', 100000)) AS body"
    )
    ref_counts = dict(
        collect_tuples(feeds.parse_documents(bodies_df), "id", "int(problem)")
    )
    assert list(ref_counts) == list(range(200)) and max(ref_counts.values()) < 20

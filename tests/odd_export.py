"""A small synthetic export for testing edge cases.

Values are drawn from short lists, so ties, nulls, duplicates and boundary values are frequent, and
the data is skewed: one article accounts for a third of the rows. Some records are intentionally
malformed.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from newsloom.sources.dataset import AS_OF, TABLE_SCHEMAS, table_path
from tests.support import message, result

IDS = ["", "É", "é", "it's", *(f"id{number}" for number in range(70))]
TITLES = [
    ...,
    None,
    "",
    " ",
    "Storm",
    " Storm ",
    "CAFÉ {0} 100%",
    "in\\out\t",
    "灯台 🚨",
]
CONTENTS = [
    ...,
    None,
    "",
    "<p>urgent</p>\n<b>plan</b>",
    "a < b",
    "<café>",
    "w " * 200,
    "é" * 1501,
]
SOURCES = [..., "", "a.example", "A.example", "b.example"]
URLS = [..., "", *(f"u{number}" for number in range(400))]
KEYWORDS = [
    "",
    None,
    " Storm",
    "storm\n",
    "CAFÉ",
    "café",
    "cafe",
    "a, b",
    "x",
    "y",
    "z",
]
FEED_TIMES = [
    None,
    "",
    "n/a",
    "2026-06-28",
    "Mon, 1 Jun 2026 23:30 PST",
    "2026-06-28T01:02:03.9Z",
]
TERMS = [
    None,
    "",
    " ",
    "%",
    "_",
    "\\",
    "storm",
    "STORM",
    "urgent%plan",
    "c_fé",
    "'",
    "${x}",
    "{0}",
]
MODELS = ["primary/large", "fallback/small", "retired"]


def generate_edge_case_tables(seed=11):
    rng = random.Random(seed)
    pick = rng.choice

    def random_article_id():
        return "hot" if rng.random() < 1 / 3 else pick(IDS)

    def random_ts():
        day = pick([0, 0, 1, 6, 9, 13, 14])
        minutes = pick([0, 5, 10, 15, 30, 22 * 60, 22 * 60 + 15])
        return AS_OF - timedelta(
            days=day, minutes=minutes, microseconds=pick([0, 0, 1])
        )

    def random_ts_string():
        iso_ts = random_ts().isoformat()
        edge_cases = [
            ...,
            None,
            "unknown",
            "2026-02-30T00:00:00Z",
            "1969-12-31T23:59:59.5-00:30",
        ]
        return pick(
            [iso_ts] * 6
            + [iso_ts.removesuffix("+00:00").replace("T", " "), *edge_cases]
        )

    def make_payload(article_id, require_fields=False):
        def pick_field(values):
            return pick(
                [
                    value
                    for value in values
                    if not require_fields or value not in (..., None)
                ]
            )

        return message(
            article_id,
            title=pick_field(TITLES),
            url=pick_field(URLS),
            source=pick_field(SOURCES),
            content=pick_field(CONTENTS),
            published=random_ts_string(),
            fetched_at=random_ts_string(),
        )

    def make_raw_value():
        text = make_payload(
            pick([random_article_id(), f"new{rng.randrange(20)}"]), rng.random() < 0.8
        )
        return pick([text] * 12 + [text[:-2], text + "}", "", "[]"])

    def make_model_result(*extra_values):
        return {
            "summary": pick(["", "s", *extra_values]),
            "importance": pick([1, 6, 7, 7, 10, 11, *extra_values]),
            "category": pick(["tech", "world", "Tech", *extra_values]),
            "keywords": pick(
                [rng.choices(KEYWORDS, k=rng.randrange(9))] * 3 + [*extra_values]
            ),
            "sentiment": pick(["positive", "negative", "Positive", *extra_values]),
            "reason": "r",
        }

    def make_enrichment(article_id, *extra_values):
        return {
            "article_id": article_id,
            **make_model_result(*extra_values),
            "model": "m",
            "processed_at": random_ts(),
        }

    def make_model_reply(article_id, model, call_no):
        reply = json.dumps(
            pick([result(importance=pick([3, 7.0, "9"])), make_model_result(None)])
        )
        error_text = pick([None] * 5 + ["", "Quota", "Quota"])
        return {
            "article_id": article_id,
            "model": model,
            "call_no": call_no,
            "latency_ms": None if model == "retired" else pick([None, 5, 5, 70, 900]),
            "reply": pick([reply] * 8 + [None, reply[:20]]),
            "error_text": error_text,
        }

    def make_envelope():
        fields = {
            "error": pick([None, "", "no colon", "kind: a: b", " Kind :"]),
            "source_topic": pick([None, "a", "a", "b"]),
            "source_offset": pick([None, *range(25)]),
            "dead_lettered_at": pick(
                [None, "soon", random_ts().isoformat(), random_ts().isoformat()]
            ),
            "original_value": pick(
                [None, make_raw_value(), make_raw_value(), make_raw_value()]
            ),
        }
        return pick([json.dumps(fields).encode()] * 9 + [b"\xff{"])

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    counters = (
        "fetched",
        "published",
        "new_articles",
        "ai_calls",
        "failures",
        "duration_s",
    )
    feeds = ["https://www.a.example/x y", "http://feeds.b.example:81", "no-scheme"]
    return {
        "feed_lists": [
            {
                "producer_id": n,
                "feed_urls": pick([None, " ,", " , ".join(rng.choices(feeds, k=3))]),
            }
            for n in range(9)
        ],
        "feed_responses": [
            {
                "response_id": n,
                "feed_url": pick(feeds),
                "polled_at": AS_OF - timedelta(minutes=5 * rng.randrange(6)),
                "attempt": rng.randrange(6),
                "http_status": pick([None, 200, 399, 400]),
                "wait_ms": pick([None, 1, 10_000, 10_001]),
                "body": pick([None, b"", b"<rss/>"]),
            }
            for n in range(90)
        ],
        "parsed_entries": [
            {
                "entry_id": n,
                "feed_url": pick(feeds),
                "fetched_at": random_ts().replace(day=1),
                "guid": pick([None, "", "g1", "g2", "hot", "hot"]),
                "link": pick([None, "", "g1", "l"]),
                "title": pick([None, "", "Q&amp;A", "Q&A "]),
                "summary": pick([None, "", "", "", "&lt;p&gt;"]),
                "published": pick(FEED_TIMES),
                "updated": pick(FEED_TIMES),
            }
            for n in range(250)
        ],
        "raw_topic": [
            {
                "kafka_offset": 7 * n,
                "topic": "news.raw",
                "record_key": pick([None, b"\xffkey"]),
                "record_value": pick(
                    [make_raw_value().encode()] * 20 + [None, b'{"a":"\xc3"}']
                ),
                "appended_at": random_ts(),
            }
            for n in range(250)
        ],
        "dead_topic": [
            {"dead_offset": n, "record_value": make_envelope()} for n in range(90)
        ],
        "bronze_news": with_duplicates(
            [
                {
                    "article_id": random_article_id(),
                    "payload": pick(
                        [make_payload("ignored")] * 20 + [message()] * 9 + ["{", "[]"]
                    ),
                    "kafka_offset": offset,
                    "ingested_at": ingested_at,
                }
                for offset, ingested_at in sorted(
                    {(n // 2, random_ts()) for n in range(330)}
                )
            ]
        ),
        "ai_results": [
            make_enrichment(article_id)
            for article_id in [*rng.sample(IDS, 45), "hot", "orphan"]
        ],
        "ai_updates": [
            {
                "write_id": 3 * n,
                **make_enrichment(pick([random_article_id()] * 9 + ["stranger"]), None),
            }
            for n in range(250)
        ],
        "model_replies": with_duplicates(
            [
                make_model_reply(article_id, model, call_no)
                for article_id in IDS + [f"new{n}" for n in range(15)]
                for model in MODELS
                for call_no in range(1, 6)
                if rng.random() < 0.9
            ]
        ),
        "cycle_runs": with_duplicates(
            [
                {
                    "run_at": random_ts(),
                    **{name: pick([None, 0, 0, 0, 25]) for name in counters},
                }
                for _ in range(80)
            ]
        ),
        "search_terms": [{"term_id": n, "term": term} for n, term in enumerate(TERMS)],
    }


def write_export(output_dir, tables):
    """Write each table as three Parquet files in random row order; omitted tables have no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = random.Random(0).sample(tables.get(name, []), len(tables.get(name, [])))
        path = Path(table_path(output_dir, name))
        path.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema))
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(output_dir)

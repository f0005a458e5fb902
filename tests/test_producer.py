"""Tests for the producer jobs. Servers are stubbed with functions, so no test uses the network."""

import hashlib
import io
import json
import urllib.error
import urllib.request
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from newsloom import schemas
from newsloom.operators import feeds
from newsloom.plans import producer
from newsloom.queries import feeds as queries
from newsloom.queries.export import Export
from newsloom.settings import RetryPolicy
from newsloom.sources import http
from newsloom.sources.senders import FolderSender, RestProxySender
from newsloom.sources.tables import create_local_df
from newsloom.sources.topics import FolderTopic, DeliveryError
from newsloom.sources.transports import HttpTransport, RecordedTransport
from tests import plain_feeds
from tests.support import START, assert_same_rows, rows, run_sql, collect_tuples

NO_BACKOFF_POLICY = RetryPolicy(first_wait_s=0)
FEED = b"<rss><channel><item><guid>g</guid><title>t</title></item></channel></rss>"


def make_call_counter(counter_dir):
    """Return a per-name call counter, backed by files because it runs in other processes."""

    def count_call(name):
        with open(counter_dir / hashlib.md5(name.encode()).hexdigest(), "ab") as file:
            file.write(b".")
            return file.tell()

    return count_call


def poll_urls(spark, urls, exchange):
    feed_lists_df = create_local_df(
        spark, [{"producer_id": 1, "feed_urls": urls}], schemas.FEED_LISTS
    )
    return producer.harvest(
        feed_lists_df,
        HttpTransport(exchange=exchange, clock=lambda: START),
        NO_BACKOFF_POLICY,
    )


def test_publish_writes_one_record_per_message(spark, data_dir, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    report = producer.publish(Export(spark, data_dir).harvest(), topic, ordered=True)

    expected = plain_feeds.published_messages(data_dir)
    assert_same_rows(rows(report.sent), expected)
    assert report.fetched == report.published == len(expected)
    expected.sort(key=lambda message: [message[name] for name in producer.FETCH_ORDER])
    records = collect_tuples(
        topic.read(), "kafka_offset", "string(record_key)", "string(record_value)"
    )
    assert [(key, json.loads(value)["title"]) for _, key, value in records] == [
        (message["article_id"], message["title"]) for message in expected
    ]


def test_offsets_increase_across_published_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch, size in enumerate([20, 0, 20]):
        records_df = spark.range(size).selectExpr(
            f"'{batch}' AS record_key", "'' AS record_value"
        )
        assert topic.publish(records_df) == size
    stored_records = collect_tuples(topic.read(), "kafka_offset", "string(record_key)")
    assert [key for _, key in stored_records] == ["0"] * 20 + ["2"] * 20
    assert len(dict(stored_records)) == 40


def test_publish_fails_on_missing_records(spark, tmp_path):
    class LossyTopic(FolderTopic):
        def read(self, publication=None):
            return super().read(publication).filter("kafka_offset > 0")

    records_df = spark.range(0, 3, 1, 1).selectExpr(
        "'k' AS record_key", "'v' AS record_value"
    )
    with pytest.raises(DeliveryError, match="2 of 3"):
        LossyTopic(spark, str(tmp_path / "topic")).publish(records_df)


def test_request_bodies_match_reference_on_export(spark, data_dir):
    poll_times_by_url = defaultdict(set)
    for poll in run_sql(data_dir, "feed_fetch").to_pylist():
        poll_times_by_url[poll["feed_url"]].add(poll["polled_at"])
    expected = {
        (feed_source["producer_id"], polled_at): []
        for feed_source in run_sql(data_dir, "feed_sources").to_pylist()
        for polled_at in poll_times_by_url[feed_source["feed_url"]]
    }
    messages = plain_feeds.published_messages(data_dir)
    for message in sorted(messages, key=lambda m: (m["list_pos"], m["entry_no"])):
        expected[message["producer_id"], message["fetched_at"]].append(message)

    requests = rows(queries.feed_ingest_http(spark, data_dir))
    assert len(requests) == len(expected)
    for request in requests:
        expected_messages = expected[request["producer_id"], request["polled_at"]]
        keys = ",".join(message["article_id"] for message in expected_messages)
        assert request["fetched"] == request["published"] == len(expected_messages)
        assert request["keys_digest"] == hashlib.sha256(keys.encode()).hexdigest()
        records = [
            {
                "key": m["article_id"],
                "value": {name: m[name] for name in schemas.MESSAGE.names},
            }
            for m in expected_messages
        ]
        records_json = json.dumps(
            records, default=lambda time: time.isoformat().replace("+00:00", "Z")
        )
        assert json.loads(request["body"]) == {"records": json.loads(records_json)}

    per_feed_requests = rows(queries.rest_batches(spark, data_dir))
    assert len(per_feed_requests) > len(requests)
    assert sum(
        len(json.loads(request["body"])["records"]) for request in per_feed_requests
    ) == len(messages)


def test_failing_feed_is_retried_and_reported_without_blocking_others(spark, tmp_path):
    count_call = make_call_counter(tmp_path)
    response_cls = http.Response
    feed_body = FEED

    def fake_exchange(request):
        attempt = count_call(request.url)
        if "dead" in request.url:
            raise ConnectionResetError
        if "flaky" in request.url and attempt < 3:
            return response_cls(503, b"")
        return response_cls(200, b"<html/>" if "page" in request.url else feed_body)

    urls = [
        f"http://{name}.example" for name in ("good", "good", "flaky", "dead", "page")
    ]
    poll_result = poll_urls(spark, ",".join(urls), fake_exchange)
    assert collect_tuples(poll_result.messages, "list_pos", "source", "fetched_at") == [
        (0, "good.example", START),
        (1, "good.example", START),
        (2, "flaky.example", START),
    ]
    assert collect_tuples(poll_result.failures, "feed_url", "problem") == [
        ("http://dead.example", "no good answer in 4 attempts"),
        ("http://page.example", "not a feed: the root element is html"),
    ]
    assert [count_call(url) - 1 for url in urls[1:]] == [1, 3, 4, 1]


def test_live_fetch_returns_one_row_per_listed_feed(spark, data_dir):
    response_cls = http.Response
    transport = HttpTransport(
        exchange=lambda r: response_cls(200 if "atom" in r.url else 404, b"abc")
    )
    polls = rows(queries.feed_fetch_live(spark, data_dir, transport, NO_BACKOFF_POLICY))
    feed_urls = set(run_sql(data_dir, "feed_sources")["feed_url"].to_pylist())
    assert sorted(poll["feed_url"] for poll in polls) == sorted(feed_urls)
    for poll in polls:
        if "atom" in poll["feed_url"]:
            assert (poll["outcome"], poll["body_bytes"], poll["last_error"]) == (
                "fetched",
                3,
                None,
            )
        else:
            assert (poll["outcome"], poll["last_error"][:10]) == (
                "skipped",
                "status 404",
            )


@pytest.mark.parametrize("refusals", [3, 4])
def test_post_is_attempted_up_to_four_times(spark, tmp_path, refusals):
    count_call = make_call_counter(tmp_path)
    response_cls = http.Response
    feed_body = FEED
    folder_sender = FolderSender(str(tmp_path / "endpoint"))

    def flaky_sender(name, body):
        if count_call(name) <= refusals:
            raise ConnectionRefusedError
        folder_sender(name, body)

    poll_result = poll_urls(
        spark, "http://a.example", lambda request: response_cls(200, feed_body)
    )
    if refusals == 4:
        with pytest.raises(PythonException, match="failed 4 times"):
            producer.post(poll_result, flaky_sender, NO_BACKOFF_POLICY)
        return
    report = producer.post(poll_result, flaky_sender, NO_BACKOFF_POLICY)
    assert report.published == 1
    assert [
        (path.read_text(),) for path in (tmp_path / "endpoint").iterdir()
    ] == collect_tuples(report.sent, "body")


def test_rest_proxy_sender_posts_with_bearer_token():
    requests = []

    def fake_proxy(request):
        requests.append(request)
        return http.Response(200 if len(requests) == 1 else 401, b"who?")

    # Dummy API key, used only in this test.
    sender = RestProxySender(
        "https://proxy.example/", api_key="made-up", exchange=fake_proxy
    )
    sender("name", '{"records":[]}')
    assert requests[0].url == "https://proxy.example/topics/news.raw"
    assert requests[0].body == b'{"records":[]}'
    assert requests[0].headers["Authorization"] == "Bearer made-up"
    assert "made-up" not in repr(sender)
    with pytest.raises(OSError, match="401 who"):
        sender("name", "{}")


def test_http_exchange_encodes_spaces_and_returns_error_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        if request.full_url.endswith("/gone"):
            raise urllib.error.HTTPError(
                request.full_url, 410, "", {}, io.BytesIO(b"gone")
            )
        return FakeResponse(request.full_url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.exchange(http.Request("http://a.test/a b", 1)) == (
        200,
        b"http://a.test/a%20b",
    )
    assert http.exchange(http.Request("http://a.example/gone", 1)) == (410, b"gone")


def test_http_exchange_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http.exchange(http.Request("file:///etc/hostname", 1))


def make_feed(*descriptions):
    """Build an RSS response from synthetic descriptions, which may be intentionally malformed."""
    items = (
        f"<item><description><![CDATA[{text}]]></description></item>"
        for text in descriptions
    )
    return http.Response(
        200, f"<rss><channel>{''.join(items)}</channel></rss>".encode()
    )


def test_oversized_character_reference_is_decoded_safely(spark):
    response = make_feed(f"a&#{'9' * 5000};b", f"&#{'0' * 5000}65;")
    poll_result = poll_urls(spark, "http://a.example", lambda request: response)
    assert collect_tuples(poll_result.messages, "entry_no", "content") == [
        (0, "a\ufffdb"),
        (1, "A"),
    ]


def test_only_undecodable_entry_is_dropped_and_reported(spark, monkeypatch):
    monkeypatch.setattr("html.unescape", lambda text: text.encode("ascii").decode())
    response = make_feed("tea & cake", "café & cake", "last")
    poll_result = poll_urls(spark, "http://a.example", lambda request: response)
    assert (
        collect_tuples(poll_result.messages, "entry_no") == [(0,), (2,)]
        and poll_result.fetched == 2
    )
    assert collect_tuples(poll_result.failures, "problem") == [
        ("entry 1 cannot be decoded",)
    ]


def test_hot_feed_fan_out_is_spread_across_tasks(spark, many_tasks, no_broadcasts):
    response = make_feed("one", "two")
    poll_result = poll_urls(
        spark, "http://hot.example," * 400, lambda request: response
    )
    task_counts_df = (
        poll_result.messages.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert poll_result.fetched == 800 and max(
        collect_tuples(task_counts_df, "count")
    ) < (200,)


def track_batch_sizes(monkeypatch, module, func_name, log_path):
    """Patch a function to log its input Arrow batch sizes in bytes, and return a log reader."""
    original_func = getattr(module, func_name)

    def log_batch_sizes(batches):
        for batch in batches:
            with open(log_path, "a") as file:
                file.write(f"{batch.nbytes}\n")
            yield batch

    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: original_func(
            df.mapInArrow(log_batch_sizes, df.schema), *args
        ),
    )
    return lambda: [int(line) for line in log_path.read_text().split()]


def poll_large_feeds(spark, num_producers):
    """Poll one feed per producer, each with a single entry of 100 kB of synthetic text."""
    feeds_df = spark.range(num_producers).selectExpr(
        "id", "'http://a.example/' || id AS feed_url"
    )
    head, tail = make_feed("|").body.decode().split("|")
    responses_df = feeds_df.selectExpr(
        *("id AS response_id", "feed_url", "timestamp_seconds(0) AS polled_at"),
        *("1 AS attempt", "200 AS http_status", "1 AS wait_ms"),
        f"binary('{head}' || repeat('x', 100000) || id || '{tail}') AS body",
    )
    feed_lists_df = feeds_df.selectExpr("id AS producer_id", "feed_url AS feed_urls")
    return producer.harvest(feed_lists_df, RecordedTransport(responses_df))


def test_documents_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    get_batch_sizes = track_batch_sizes(
        monkeypatch, feeds, "parse_documents", tmp_path / "batches"
    )
    assert poll_large_feeds(spark, 400).fetched == 400
    assert sum(get_batch_sizes()) > 40_000_000 and max(get_batch_sizes()) < 1_500_000


def test_request_bodies_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    get_batch_sizes = track_batch_sizes(
        monkeypatch, producer, "send_all", tmp_path / "batches"
    )
    report = producer.post(
        poll_large_feeds(spark, 400), FolderSender(str(tmp_path / "endpoint"))
    )
    assert report.published == len(list((tmp_path / "endpoint").iterdir())) == 400
    assert sum(get_batch_sizes()) > 40_000_000 and max(get_batch_sizes()) < 1_500_000

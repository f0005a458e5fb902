"""Tests for the LLM enrichment stage. All replies and error messages here are synthetic."""

import json
import re
from collections import Counter
from datetime import timedelta

import pytest

from newsloom import schemas
from newsloom.functions.replies import PROMPT_INSTRUCTION
from newsloom.operators import backlog, enrichments
from newsloom.operators.failover import Failover
from newsloom.plans import enrichment as stage
from newsloom.queries import enrichment as queries
from newsloom.queries.export import FALLBACK_MODEL, PRIMARY_MODEL, UNTHROTTLED_ALLOWANCE
from newsloom.settings import EnrichmentLimits, RetryPolicy
from newsloom.sources import http
from newsloom.sources.dataset import AS_OF
from newsloom.sources.providers import (
    MODELS_SETTING,
    ChatModel,
    LiveProvider,
    RecordedProvider,
    configured_providers,
)
from newsloom.sources.tables import create_local_df
from tests.support import (
    START,
    at,
    enrichment,
    read_exported_rows,
    make_recorded_failover,
    reply,
    rows,
    run_sql,
    collect_tuples,
)


def make_articles_df(spark, article_ids):
    """Build silver articles in queue order, with uppercased IDs as titles so ID leaks show up."""
    articles = [
        {
            "article_id": article_id,
            "title": article_id.upper(),
            "content_clean": "",
            "published": at(-position),
        }
        for position, article_id in enumerate(article_ids)
    ]
    return create_local_df(spark, articles, schemas.SILVER)


def test_classifies_call_outcomes(spark):
    cases = [
        (reply(confidence=0.5, summary=""), None, "ok", ""),
        (reply(importance=7.0), None, "ok", ""),
        (reply(importance="10", keywords=list("abcdefgh")), None, "ok", ""),
        (reply(importance=0, keywords=[]), None, "invalid", "importance,keywords"),
        (
            reply(importance=7.5, keywords=list("abcdefghi")),
            None,
            "invalid",
            "importance,keywords",
        ),
        (
            reply(importance=True, keywords=["a", None]),
            None,
            "invalid",
            "importance,keywords",
        ),
        (
            reply(importance=10**30, keywords=["a", 1]),
            None,
            "invalid",
            "importance,keywords",
        ),
        (reply(keywords="a", category="Tech"), None, "invalid", "category,keywords"),
        (
            reply(sentiment=..., reason=3, summary=None),
            None,
            "invalid",
            "reason,sentiment,summary",
        ),
        (f"```json\n{reply()}\n```", None, "invalid", "json"),
        (None, None, "invalid", "json"),
        (reply(), "", "error", None),
        (None, "resource exhausted", "error", None),
        (None, "status=Resource_Exhausted", "quota", None),
        (None, "insufficient_quota", "quota", None),
    ]
    replies = [
        {"call_no": n, "reply": c[0], "error_text": c[1]} for n, c in enumerate(cases)
    ]
    classified_df = enrichments.classify_calls(
        create_local_df(spark, replies, schemas.MODEL_REPLIES)
    )
    assert collect_tuples(classified_df, "call_no", "outcome", "bad_fields") == [
        (call_no, *case[2:]) for call_no, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("models", "endings"),
    [
        (
            "AB",
            {
                "A ok, B ok": ("enriched", 1, "A"),
                "A invalid, B ok": ("enriched", 2, "B"),
                "A quota, B error, A ok": ("enriched", 3, "A"),
                "A quota, B error, A quota": ("failed", 3, None),
                "A quota, B quota, A ok": ("quota_exhausted", 2, None),
                "A error, B quota, A quota": ("quota_exhausted", 3, None),
                "A error, B error, A error, B ok": ("failed", 3, None),
                "": ("failed", 3, None),
            },
        ),
        (
            "A",
            {
                "A quota, A ok": ("quota_exhausted", 1, None),
                "A error, A invalid, A ok": ("enriched", 3, "A"),
            },
        ),
        ("ABCD", {"A quota, B quota, C quota, D ok": ("failed", 3, None)}),
    ],
)
def test_failover_rotates_through_providers(spark, models, endings):
    failover = make_recorded_failover(
        spark, {script: script for script in endings}, models
    )
    outcomes_df = failover.score(make_articles_df(spark, endings))
    assert collect_tuples(
        outcomes_df, "article_id", "status", "attempts", "model"
    ) == sorted((script, *expected) for script, expected in endings.items())


@pytest.mark.parametrize("shared", [True, False])
def test_shared_and_separate_recordings_handle_duplicates_and_nulls(spark, shared):
    calls = [
        ("a", "A", 2, reply()),
        ("a", "A", 2, reply()),
        ("b", "B", 1, reply()),
        ("c", "A", 1, None),
        ("c", "B", 2, reply()),
        ("c", "A", None, reply()),
        ("c", None, 1, reply()),
        (None, "A", 1, reply()),
    ]
    fields = ("article_id", "model", "call_no", "reply")
    replies = [dict(zip(fields, call, strict=True)) for call in calls]
    primary_df = create_local_df(spark, replies, schemas.MODEL_REPLIES)
    fallback_df = primary_df if shared else primary_df.filter("model = 'B'")
    failover = Failover(
        [RecordedProvider("A", primary_df), RecordedProvider("B", fallback_df)]
    )
    articles_df = spark.sql(
        "SELECT explode(array('a', 'b', 'b', 'c', 'd', NULL)) AS article_id"
    )
    assert collect_tuples(
        failover.score(articles_df), "article_id", "status", "attempts", "model"
    ) == [
        (None, "failed", 3, None),
        ("a", "enriched", 3, "A"),
        ("b", "enriched", 2, "B"),
        ("b", "enriched", 2, "B"),
        ("c", "failed", 3, None),
        ("d", "failed", 3, None),
    ]


def test_failover_raises_without_providers():
    with pytest.raises(ValueError, match="no model provider"):
        Failover([])


@pytest.mark.parametrize(("used", "size"), [(None, 10), (195, 5), (250, 0)])
def test_batch_size_respects_cycle_cap_and_daily_budget(spark, used, size):
    midnight = START.replace(hour=0)
    runs = [
        {"run_at": midnight - timedelta(microseconds=1), "ai_calls": 200},
        {"run_at": midnight, "ai_calls": used},
    ]
    budget_df = backlog.budget(
        create_local_df(spark, runs, schemas.RUNS), EnrichmentLimits(), START
    )
    assert budget_df.first().batch_size == size


@pytest.mark.parametrize("pace_s", [0, 0.01])
def test_quota_exhaustion_keeps_earlier_results_and_defers_the_rest(
    spark, store, pace_s
):
    scripts = {
        "a": "A error",
        "b": "A ok",
        "c": "A quota, B quota",
        "d": "A ok",
        "e": "A ok",
    }
    store.silver.append(make_articles_df(spark, scripts))
    limits = EnrichmentLimits(cycle_cap=4, pace_s=pace_s)
    assert stage.enrich(
        store, make_recorded_failover(spark, scripts), limits, START
    ) == (4, 1)
    assert rows(store.enrichments.read()) == [enrichment("b", model="A")]


def test_live_calls_are_throttled_omit_ids_and_stop_on_success_or_quota(
    spark, store, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    valid_reply = reply()
    waits = []
    monkeypatch.setattr(stage, "sleep", waits.append)

    def make_provider(label):
        def fake_model(prompt):
            title = prompt.split("Title: ")[1].strip()
            with open(call_log, "a") as file:
                file.write(f"{label} {title} {title.lower() in prompt}\n")
            if title == "X-DRY" or (title, label) == ("X-SECOND", "A"):
                raise OSError("out of quota")
            return valid_reply

        return LiveProvider(label, fake_model)

    store.silver.append(
        make_articles_df(spark, ["x-first", "x-second", "x-dry", "x-deferred"])
    )
    assert stage.enrich(
        store,
        Failover([make_provider("A"), make_provider("B")]),
        EnrichmentLimits(),
        START,
    ) == (4, 2)
    assert collect_tuples(store.enrichments.read(), "article_id", "model") == [
        ("x-first", "A"),
        ("x-second", "B"),
    ]
    expected = ["A X-FIRST", "A X-SECOND", "B X-SECOND", "A X-DRY", "B X-DRY"]
    assert call_log.read_text().splitlines() == [f"{call} False" for call in expected]
    assert waits == [0, 13, 13]


def test_chat_model_scores_next_batch(spark, data_dir):
    response_cls = http.Response
    content = reply(importance=9)

    def fake_endpoint(request):
        assert request.url == "https://models.example/v1/chat/completions"
        if json.loads(request.body)["model"] == "large":
            return response_cls(429, b'{"error": "insufficient_quota"}')
        return response_cls(
            200, json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    providers = [
        LiveProvider(
            name, ChatModel("https://models.example/v1", name, exchange=fake_endpoint)
        )
        for name in ("large", "small")
    ]
    limits = EnrichmentLimits(daily_budget=10_000, pace_s=0.01, paced_together=6)
    scored_df = queries.enrich_live_model(spark, data_dir, providers, limits)
    assert (
        collect_tuples(scored_df, "status", "model", "importance")
        == [("enriched", "small", 9)] * 10
    )
    with pytest.raises(ValueError, match="no model provider"):
        queries.enrich_live_model(spark, data_dir, allowance=limits)


def test_unthrottled_quota_exhaustion_stops_calls_and_reports_error(
    spark, store, tmp_path
):
    call_log = tmp_path / "calls"

    def raise_quota_error(prompt):
        with open(call_log, "a") as file:
            file.write(".")
        raise OSError("out of quota")

    store.silver.append(make_articles_df(spark, "abcdefg"))
    failover = Failover([LiveProvider(label, raise_quota_error) for label in "AB"])
    _, outcomes_df = stage.enrich_with_outcomes(
        store, failover, UNTHROTTLED_ALLOWANCE, START
    )
    assert call_log.read_text() == ".."
    assert collect_tuples(outcomes_df, "article_id", "status", "attempts", "error") == [
        ("a", "quota_exhausted", 2, "out of quota"),
        *((article_id, "deferred", 0, None) for article_id in "bcdefg"),
    ]


def test_chat_model_sends_response_schema_and_retries_only_server_errors():
    success_body = json.dumps({"choices": [{"message": {"content": "fine"}}]}).encode()
    responses = [(503, b"busy"), (200, success_body), (401, b"bad key")]

    def fake_endpoint(request):
        json_schema = json.loads(request.body)["response_format"]["json_schema"]
        assert "importance" in json_schema["schema"]["required"]
        return http.Response(*responses.pop(0))

    policy = RetryPolicy(first_wait_s=0)
    model = ChatModel(
        "https://models.example", "m", policy=policy, exchange=fake_endpoint
    )
    assert model("prompt") == "fine"
    with pytest.raises(OSError, match="401 bad key"):
        model("prompt")


def test_reads_models_from_session_config_and_api_keys_from_env(spark, monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("FIRST_API_KEY", "made-up")
    session = spark.newSession()
    session.conf.set(
        MODELS_SETTING, "first/a/b=https://a.example, second/c=https://b.example"
    )
    assert [
        (p.label, p.model.name, p.model.api_key) for p in configured_providers(session)
    ] == [
        ("first/a/b", "a/b", "made-up"),
        ("second/c", "c", ""),
    ]


def test_prompt_contains_only_instruction_and_article(spark, any_dir):
    pending_articles = run_sql(any_dir, "unenriched_articles").to_pylist()
    prompts = {
        row["article_id"]: row for row in rows(queries.enrich_prompts(spark, any_dir))
    }
    assert len(prompts) == len(pending_articles)
    for article in pending_articles:
        actual = prompts[article["article_id"]]
        text = article["content_clean"]
        source = "unknown" if article["source"] is None else article["source"]
        header = f"Source: {source}\nTitle: {article['title'] or ''}\n\n"
        assert actual["article_block"] == header + text[:1500]
        assert actual["truncated"] == (len(text) > 1500)
        assert actual["prompt"] == PROMPT_INSTRUCTION + actual["article_block"]


def test_upsert_keeps_last_valid_write_and_is_idempotent(spark, store):
    store.enrichments.append(
        create_local_df(spark, [enrichment(n) for n in "ab"], schemas.ENRICHMENTS)
    )
    writes = [
        enrichment("a", model="first"),
        enrichment(
            "a", model="second", processed_at=at(-99), keywords=None, category="odd"
        ),
        enrichment("a", importance=11),
        enrichment("b", summary=None),
        enrichment("new", keywords=["x", None]),
    ]
    writes_with_ids = [
        {"write_id": write_id, **write} for write_id, write in enumerate(writes)
    ]
    for _ in range(2):
        rejected_df = stage.upsert_enrichments(
            store, create_local_df(spark, writes_with_ids, schemas.ENRICHMENT_WRITES)
        )
        assert collect_tuples(rejected_df, "write_id", "bad_fields") == [
            (2, "importance"),
            (3, "summary"),
        ]
        assert collect_tuples(
            store.enrichments.read(), "article_id", "model", "keywords"
        ) == [
            ("a", "second", []),
            ("b", "m", ["k1", "k2"]),
            ("new", "m", ["x", None]),
        ]


class ReferenceFailover:
    """Pure-Python failover over an export's recorded replies; call counts persist across runs."""

    def __init__(self, data_dir):
        calls = run_sql(data_dir, "judged_calls").to_pylist()
        self.calls = {(c["article_id"], c["model"], c["call_no"]): c for c in calls}
        self.made = Counter()

    def take(self, article_id):
        exhausted_models = set()
        for attempts, model in enumerate(
            [PRIMARY_MODEL, FALLBACK_MODEL, PRIMARY_MODEL], 1
        ):
            self.made[article_id, model] += 1
            call = self.calls.get((article_id, model, self.made[article_id, model]), {})
            if call.get("outcome") == "ok":
                return "enriched", attempts, call
            exhausted_models |= {model} if call.get("outcome") == "quota" else set()
            if len(exhausted_models) == 2:
                return "quota_exhausted", attempts, {}
        return "failed", 3, {}


@pytest.mark.parametrize(
    ("export", "hours"), [("data_dir", 26), ("tiny_dir", 26), ("odd_dir", 3)]
)
def test_backlog_drain_matches_reference(spark, request, export, hours):
    data_dir = request.getfixturevalue(export)
    queue = (
        run_sql(data_dir, "unenriched_articles")
        .sort_by("queue_pos")["article_id"]
        .to_pylist()
    )
    run_log = [
        (run["run_at"], run["ai_calls"] or 0)
        for run in read_exported_rows(data_dir, "cycle_runs")
    ]
    reference = ReferenceFailover(data_dir)
    expected = []
    for now in (AS_OF + timedelta(minutes=5 * cycle) for cycle in range(12 * hours)):
        midnight = now.replace(hour=0, minute=0)
        calls_today = sum(calls for run_at, calls in run_log if run_at >= midnight)
        batch = queue[: max(0, min(10, 200 - calls_today))]
        quota_exhausted = False
        run_log.append((now, len(batch)))
        for position, article_id in enumerate(batch, 1):
            status, attempts, call = (
                ("deferred", 0, {}) if quota_exhausted else reference.take(article_id)
            )
            expected.append(
                (now, position, article_id, status, attempts, call.get("importance"))
            )
            quota_exhausted |= status == "quota_exhausted"
            if call:
                queue.remove(article_id)
    assert (
        collect_tuples(queries.backlog_drain(spark, data_dir, hours=hours)) == expected
    )


def test_backlog_drain_stores_results_and_logs_every_cycle(spark, store):
    scripts = {"a": "A quota, B quota, A ok", "b": "A ok", "c": ""}
    store.silver.append(make_articles_df(spark, scripts))
    limits = EnrichmentLimits(cycle_cap=2, daily_budget=5, pace_s=0)
    cycle_times = [at(0), at(5), at(10), at(15), at(days=1)]
    stage.drain_backlog(
        store, make_recorded_failover(spark, scripts), limits, cycle_times
    )
    assert collect_tuples(store.runs.read(), "run_at", "ai_calls") == list(
        zip(cycle_times, [2, 2, 1, 0, 1], strict=True)
    )
    assert collect_tuples(store.enrichments.read(), "article_id", "processed_at") == [
        ("a", at(5)),
        ("b", at(5)),
    ]


def test_backfill_matches_reference(spark, any_dir):
    pending_ids = run_sql(any_dir, "unenriched_articles")["article_id"].to_pylist()
    reference, call_counts, accepted = ReferenceFailover(any_dir), Counter(), {}
    for pass_no in range(1, 100):
        previous_count = len(accepted)
        for article_id in set(pending_ids) - set(accepted):
            _, attempts, call = reference.take(article_id)
            call_counts[article_id] += attempts
            accepted |= {article_id: {**call, "pass_no": pass_no}} if call else {}
        if len(accepted) == previous_count:
            break
    fields = ("pass_no", "model", "importance", "category")
    actual_df = queries.enrich_backfill(spark, any_dir)
    assert collect_tuples(
        actual_df, "article_id", "calls", "enriched_in", *fields[1:]
    ) == sorted(
        (
            pending_id,
            call_counts[pending_id],
            *map(accepted.get(pending_id, {}).get, fields),
        )
        for pending_id in pending_ids
    )


def test_backfill_accumulates_call_counts_and_skips_enriched_on_restart(spark, store):
    scripts = {f"a{n}": "A error, " * n + "A ok" for n in range(6)} | {"never": ""}
    store.silver.append(make_articles_df(spark, scripts))
    failover = make_recorded_failover(spark, scripts, models="A", attempts=1)
    assert collect_tuples(
        stage.backfill(store, failover), "article_id", "pass_no", "calls", "status"
    ) == [
        *((f"a{n}", n + 1, n + 1, "enriched") for n in range(6)),
        ("never", 7, 7, "failed"),
    ]
    assert collect_tuples(stage.backfill(store, failover), "article_id") == [("never",)]


def test_handles_empty_backlog(spark, store):
    failover = make_recorded_failover(spark, {})
    assert stage.enrich(store, failover, UNTHROTTLED_ALLOWANCE, START) == (0, 0)
    assert stage.enrich(store, failover, EnrichmentLimits(), START) == (0, 0)
    assert rows(stage.backfill(store, failover)) == []
    assert (
        rows(stage.drain_backlog(store, failover, UNTHROTTLED_ALLOWANCE, [START])) == []
    )


def test_large_cycle_cap_avoids_single_partition_and_broadcast(
    spark, store, stored_plans
):
    store.silver.append(make_articles_df(spark, "abc"))
    scripts = {"a": "A ok", "b": "A quota, B quota", "c": "A ok"}
    limits = EnrichmentLimits(cycle_cap=10**6, daily_budget=10**6, pace_s=0)
    assert stage.enrich(
        store, make_recorded_failover(spark, scripts), limits, START
    ) == (3, 1)
    plans = stored_plans()
    assert not re.search(r"TakeOrdered|Coalesce|BroadcastHashJoin\n.*article_id", plans)
    assert all(
        "_slice" in window for window in re.findall(".*windowspecdefinition.*", plans)
    )

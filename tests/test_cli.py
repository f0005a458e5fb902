from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newsloom import cli, schemas
from newsloom.queries.export import FALLBACK_MODEL, PRIMARY_MODEL
from newsloom.sources.dataset import table_path
from newsloom.sources.folders import stream_parquet
from newsloom.sources.tables import create_local_df
from newsloom.streaming.articles import ArticleSessionizer
from newsloom.streaming.runner import ROCKSDB_STATE_STORE
from tests.support import make_bronze_row, collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_end_to_end_from_feeds_to_pages(run, tiny_dir, store, tmp_path, capsys):
    store_args = ("--store", store.root)
    topic_args = ("--topic", tmp_path / "topic")
    feed_args = ("--feed-lists", table_path(tiny_dir, "feed_lists"))
    feed_args += ("--responses", table_path(tiny_dir, "feed_responses"))
    model_args = (
        "--replies",
        table_path(tiny_dir, "model_replies"),
        PRIMARY_MODEL,
        FALLBACK_MODEL,
    )
    run_once_args = ("--once", "--pace", 0, "--cap", 3)

    assert run("produce", *feed_args, *topic_args) == 0
    assert run("stream", *store_args, *topic_args, *model_args, *run_once_args) == 0
    assert run("produce", *feed_args, *topic_args) == 0
    assert run("consume", *store_args, *topic_args) == 0
    assert run("cycle", *store_args, *topic_args, *model_args, *run_once_args) == 0
    article_count = store.silver.read().count()
    assert collect_tuples(store.runs.read(), "new_articles", "ai_calls") == [
        (0, 3),
        (article_count, 3),
    ]

    assert run("backfill", *store_args, *model_args) == 0
    assert run("replay", *store_args) == 0
    assert run("compact", *store_args) == 0
    assert "bronze/write=000000002" in capsys.readouterr().out
    for page in ("alerts", "latest", "search", "statistics", "ops", "runs"):
        assert (
            run("page", page, *store_args, "--term", "e", "--output", tmp_path / page)
            == 0
        )
        assert pq.read_table(tmp_path / page).num_rows

    assert run("produce", *feed_args, "--endpoint", tmp_path / "an endpoint") == 0
    assert list((tmp_path / "an endpoint").glob("*.json"))


def test_failed_quality_check_returns_nonzero_exit_code(run, spark, store):
    store.bronze.append(
        create_local_df(spark, [make_bronze_row("a", 1, url=...)], schemas.BRONZE)
    )
    assert run("refresh", "--rebuild", "--store", store.root) == 1


def test_cycle_requires_model_provider(run, store, tmp_path):
    with pytest.raises(ValueError, match="no model provider"):
        run("cycle", "--once", "--store", store.root, "--topic", tmp_path / "topic")


def test_query_prints_results(run, tiny_dir, capsys):
    assert run("query", "daily_budget", tiny_dir) == 0
    assert "batch_size" in capsys.readouterr().out


def test_stream_uses_rocksdb_state_store_and_output_can_be_compacted(
    run, spark, store, tmp_path
):
    job = ArticleSessionizer(store)
    input_dir = str(tmp_path / "inbox")
    for offset in (1, 2):
        batch_df = create_local_df(
            spark, [make_bronze_row("a", offset, offset)], schemas.BRONZE
        )
        batch_df.write.parquet(input_dir, mode="append")
        job.run(stream_parquet(spark, input_dir, schemas.BRONZE))
    assert (
        ROCKSDB_STATE_STORE
        in Path(store.position("presence"), "offsets", "0").read_text()
    )
    assert run("compact", "--store", store.root) == 0
    assert store.opened["presence"].writes()[-1].mode == "replace"
    assert collect_tuples(job.sessions(), "deliveries") == [(2,)]

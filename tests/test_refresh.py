import random

import pytest

from newsloom import schemas
from newsloom.operators.medallion import to_gold, to_silver
from newsloom.operators.quality import check_table
from newsloom.plans import refresh
from newsloom.sources.tables import create_local_df
from tests.support import make_bronze_row, rows, collect_tuples


def create_bronze_df(spark, *deliveries):
    return create_local_df(spark, deliveries, schemas.BRONZE)


@pytest.fixture(scope="module")
def loads():
    rng = random.Random(5)
    deliveries = [
        make_bronze_row(
            f"a{rng.randrange(25)}", offset, rng.randrange(6), title=f"copy {offset}"
        )
        for offset in range(90)
    ]
    rng.shuffle(deliveries)
    return [deliveries[start::3] for start in range(3)]


def test_deduplication_keeps_earliest_batch_then_lowest_offset(spark):
    bronze_df = create_bronze_df(
        spark,
        make_bronze_row("a", 1, minutes=5, title="later batch"),
        make_bronze_row("a", 9, title="same batch"),
        make_bronze_row("a", 8, title="\u00a0first "),
        make_bronze_row("a", 8, title="\u00a0first "),
        # Intentionally malformed JSON payload.
        {**make_bronze_row("b", 2), "payload": '{"title": "cut'},
        make_bronze_row("b", 3, title="readable but later"),
    )
    assert collect_tuples(
        to_silver(bronze_df), "article_id", "title", "content_clean"
    ) == [
        ("a", "first", ""),
        ("b", None, ""),
    ]


def test_merge_load_is_order_independent_and_idempotent(spark, store, loads):
    for load in loads:
        assert rows(refresh.merge_load(create_bronze_df(spark, *load), store.silver))
    for load in loads:
        assert not rows(
            refresh.merge_load(create_bronze_df(spark, *load), store.silver)
        )
    assert collect_tuples(store.silver.read()) == collect_tuples(
        to_silver(create_bronze_df(spark, *sum(loads, [])))
    )


def test_incremental_refresh_matches_rebuild_after_crash_and_compaction(
    spark, store, loads, monkeypatch
):
    store.bronze.append(create_bronze_df(spark, *loads[0]))
    refresh.catch_up(store)

    store.bronze.append(create_bronze_df(spark, *loads[1]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.gold, "upsert", lambda *_: 1 / 0)
        refresh.catch_up(store)

    store.silver.compact()
    store.bronze.append(create_bronze_df(spark, *loads[2]))
    refresh.catch_up(store)
    incremental_rows = collect_tuples(store.gold.read())
    version = store.gold.version()
    assert incremental_rows == collect_tuples(to_gold(to_silver(store.bronze.read())))

    for table in store.main_tables.values():
        table.compact()
    refresh.catch_up(store)
    assert store.gold.version() == version
    refresh.rebuild(store)
    assert collect_tuples(store.gold.read()) == incremental_rows


def test_refresh_upserts_only_for_late_arriving_data(spark, store):
    loads = [
        make_bronze_row("a", 1, 5),
        make_bronze_row("b", 2, 10),
        make_bronze_row("a", 3, 0, title="early"),
    ]
    for load in loads:
        store.bronze.append(create_bronze_df(spark, load))
        refresh.catch_up(store)
    assert [write.mode for write in store.gold.writes()] == [
        "replace",
        "append",
        "upsert",
    ]
    assert collect_tuples(store.gold.read(), "article_id", "title") == [
        ("a", "early"),
        ("b", "t"),
    ]


@pytest.mark.parametrize("update", [refresh.rebuild, refresh.catch_up])
def test_quality_violation_fails_refresh_without_rollback(spark, store, update):
    refresh.rebuild(store)
    store.bronze.append(
        create_bronze_df(
            spark, make_bronze_row("a", 1, title=...), make_bronze_row("b", 2, url="")
        )
    )
    with pytest.raises(refresh.CheckViolation, match=r"^silver\.title not_null: 1$"):
        update(store)
    assert store.gold.read().count() == 2


@pytest.mark.parametrize("update", [refresh.rebuild, refresh.catch_up])
def test_new_article_count_excludes_duplicates_and_updates(spark, store, update):
    loads = [
        [],
        [
            make_bronze_row("a", 1, 5),
            make_bronze_row("a", 1, 5),
            make_bronze_row("b", 2, 5),
        ],
        [
            make_bronze_row("a", 3, 0),
            make_bronze_row("b", 4, 10),
            make_bronze_row("c", 5, 10),
        ],
        [make_bronze_row("c", 6, 15)],
        [],
    ]
    for load, expected_new_count in zip(loads, [0, 2, 1, 0, 0], strict=True):
        store.bronze.append(create_bronze_df(spark, *load))
        assert update(store) == expected_new_count


def test_quality_violation_fails_every_refresh_until_fixed(spark, store):
    refresh.rebuild(store)
    for load in (
        [make_bronze_row("a", 1, 5, title=...)],
        [],
        [make_bronze_row("b", 2, 10)],
    ):
        store.bronze.append(create_bronze_df(spark, *load))
        with pytest.raises(refresh.CheckViolation, match="title not_null"):
            refresh.catch_up(store)
    store.bronze.append(create_bronze_df(spark, make_bronze_row("a", 0, 0)))
    refresh.catch_up(store)

    store.silver.append(to_silver(create_bronze_df(spark, make_bronze_row("b", 3, 15))))
    with pytest.raises(refresh.CheckViolation, match="article_id unique"):
        refresh.catch_up(store)


def test_checks_count_duplicate_keys_and_null_rows(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', NULL), ('a', NULL), ('b', 1), (NULL, 1), (NULL, 1)"
    )
    assert collect_tuples(check_table(df, "col1", ["col1", "col2"])) == [
        ("col1", "not_null", 6, 2, False),
        ("col1", "unique", 6, 1, False),
        ("col2", "not_null", 6, 2, False),
    ]
    assert collect_tuples(check_table(df.limit(0), "col1", [])) == [
        ("col1", "unique", 0, 0, True)
    ]

"""Range-partitioned operators match plain Python results, even when a key spans all partitions."""

import random
from itertools import accumulate, groupby

import pytest

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators.ordering import (
    Sequences,
    compute_top_k_with_filter,
    count_value_frequencies,
    exact_percentile,
    top_k,
    with_global_row_number,
)
from newsloom.operators.skew import salted_lookup
from newsloom.sources.tables import create_local_df
from tests.support import rows, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = schemas.build_schema(key=schemas.STRING, time=schemas.LONG, value=schemas.INT)


@pytest.fixture(scope="module")
def events():
    choose = random.Random(7).choice
    keys = ["hot"] * 12 + list("abc")
    values = [1, 1, 1, 1, 2, None]
    return [
        {"key": choose(keys), "time": time, "value": choose(values)}
        for time in range(400)
    ]


@pytest.fixture
def sequences(spark, events):
    return Sequences.of(create_local_df(spark, events, SCHEMA), ["key"], ["time"])


def group_by_key(events):
    sorted_events = sorted(events, key=lambda event: (event["key"], event["time"]))
    return [
        list(group) for _, group in groupby(sorted_events, lambda event: event["key"])
    ]


def test_hot_key_is_spread_across_partitions(sequences):
    assert (
        sequences.sliced.filter("key = 'hot'").select("_slice").distinct().count() >= 5
    )


def test_global_row_numbers_are_contiguous_with_nulls_last(spark, events):
    numbered_df = with_global_row_number(
        create_local_df(spark, events, SCHEMA), ["value DESC", "time"], "pos"
    )
    expected = sorted(events, key=lambda event: (-(event["value"] or 0), event["time"]))
    assert collect_tuples(numbered_df, "pos", "time") == [
        (i, e["time"]) for i, e in enumerate(expected, 1)
    ]


def test_previous_values_carry_across_partitions(sequences, events):
    expected = [
        (event["time"], group[index - 1]["value"] if index else None)
        for group in group_by_key(events)
        for index, event in enumerate(group)
    ]
    result_df = sequences.with_previous("value", "before").rows
    assert collect_tuples(result_df, "time", "before") == sorted(expected)


def test_running_totals_carry_across_partitions(sequences, events):
    expected = []
    for group in group_by_key(events):
        times = [event["time"] for event in group]
        expected += zip(
            times, accumulate(times), [sum(times)] * len(times), strict=True
        )
    result_df = sequences.with_running_total("time", "total").rows
    assert collect_tuples(result_df, "time", "total", "total_all") == sorted(expected)


@pytest.mark.parametrize("constant", [False, True])
def test_runs_merge_across_partitions(spark, events, constant):
    filled_events = [
        {**event, "value": 0 if constant else event["value"] or 0} for event in events
    ]
    expected = []
    for group in group_by_key(filled_events):
        runs = [list(run) for _, run in groupby(group, lambda event: event["value"])]
        end_times = [run[0]["time"] for run in runs[1:]] + [None]
        expected += [
            (
                run[0]["key"],
                run_number,
                run[0]["value"],
                len(run),
                run[0]["time"],
                end_time,
            )
            for run_number, (run, end_time) in enumerate(
                zip(runs, end_times, strict=True), 1
            )
        ]
    sequences = Sequences.of(
        create_local_df(spark, filled_events, SCHEMA), ["key"], ["time"]
    )
    assert collect_tuples(sequences.runs("value", "time")) == expected


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_percentiles_are_exact(spark, events, percent):
    df = create_local_df(spark, events, SCHEMA).selectExpr("key", "time DIV 3 AS x")
    grouped = count_value_frequencies(df, ["key"], "x").groupBy("key")
    expected = [
        (group[0]["key"], group[-(-percent * len(group) // 100) - 1]["time"] // 3)
        for group in group_by_key(events)
    ]
    assert (
        collect_tuples(
            grouped.agg(*to_aliased_columns(x=exact_percentile("x", percent)))
        )
        == expected
    )


def test_top_k_with_large_k_matches_full_sort(spark, many_tasks):
    sizes_df = spark.range(5000).selectExpr("id", "1 + id * id % 997 AS size")
    expected = sorted(range(5000), key=lambda n: (-(n * n % 997), n))[:1200]
    assert collect_tuples(top_k(sizes_df, ["size DESC", "id"], 1200), "pos", "id") == [
        *enumerate(expected, 1)
    ]


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_k_filter_keeps_all_top_k_rows(spark, k):
    names_df = spark.range(2000).selectExpr("concat(id, chr(39)) AS name")
    top_k_df, top_k_filter = compute_top_k_with_filter(
        names_df, ["name DESC"], k, "name"
    )
    assert names_df.filter(top_k_filter).join(top_k_df, "name").count() == k


def test_empty_input_gives_empty_output(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert rows(with_global_row_number(empty_df, ["time"], "pos")) == []
    assert rows(top_k(empty_df, ["time"], 3)) == []
    assert rows(Sequences.of(empty_df, ["key"], ["time"]).runs("value", "time")) == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, events, how):
    df = create_local_df(spark, events, SCHEMA)
    counts_df = df.filter("key != 'a'").groupBy("key").count()
    columns = ("key", "time", "count")
    assert collect_tuples(
        salted_lookup(df, counts_df, ["key"], "time", how), *columns
    ) == collect_tuples(df.join(counts_df, "key", how), *columns)


@pytest.mark.parametrize(
    ("how", "key_type", "known", "blocks"),
    [
        ("inner", "BIGINT", 3000, 100),
        ("inner", "BIGINT", 3000, 1),
        ("inner", "BIGINT", 0, 100),
        ("inner", "INT", 3000, 100),
        ("left", "BIGINT", 3000, 100),
    ],
)
def test_prefiltered_lookup_matches_plain_join(
    spark, monkeypatch, how, key_type, known, blocks
):
    monkeypatch.setattr("newsloom.operators.skew.BROADCAST_BLOCKS", blocks)
    df = spark.range(8000).selectExpr("id", "nullif(id % 5000, 7) AS key")
    lookup_df = spark.range(known).selectExpr(
        f"CAST(id AS {key_type}) AS key", "2 * id AS twice"
    )
    result_df = salted_lookup(df, lookup_df, ["key"], "id", how, screen=True)
    assert collect_tuples(result_df) == collect_tuples(df.join(lookup_df, "key", how))

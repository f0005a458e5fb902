import random
from collections import Counter, defaultdict

import pytest

from newsloom.llm import queries
from newsloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.support import CONFLICTING_COLUMNS, corpus, edge_case_documents
from tests.support import read_exported_rows, rows, collect_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 1_000_000])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(11)
    keys = [0, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(300)]
    keys_df = corpus(spark, [(key, None) for key in keys])
    actual = collect_tuples(keys_df, "doc_id", jump_hash("doc_id", shards))
    assert actual == [(key, reference_jump_hash(key, shards)) for key in sorted(keys)]


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(spark):
    reassigned = rows(find_reassigned_rows(spark.range(50_000).toDF("doc_id"), 24, 25))
    assert {row["grown_shard"] for row in reassigned} == {24}
    assert len(reassigned) == pytest.approx(2000, rel=0.1)


def test_handles_edge_cases_hot_key_and_conflicting_columns(spark, many_tasks):
    docs = edge_case_documents() + [(None, "hot")] * 100 + [(n, "") for n in range(200)]
    assignments = rows(
        assign_shards(corpus(spark, docs, [*CONFLICTING_COLUMNS, "shard", "tie"]), 5)
    )
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(docs)
    assert len({(row["doc_id"], row["shard"]) for row in assignments}) == len(
        dict(docs)
    )
    assert_contiguous_slots(assignments)
    assert not rows(assign_shards(corpus(spark, []), 5))


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    docs_df = corpus(spark, [(n, str(n)) for n in range(100)])
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected_df = assign_shards(docs_df.repartition(7), 4)
    assert collect_tuples(written_df, *expected_df.columns) == collect_tuples(
        expected_df
    )


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    assignments = rows(queries.document_shards(spark, data_dir))
    docs = read_exported_rows(data_dir, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode()) + 8 for row in docs}
    assert {row["doc_id"]: row["size"] for row in assignments} == sizes
    assert all(row["grown_shard"] in (row["shard"], 24) for row in assignments)
    assert_contiguous_slots(assignments)

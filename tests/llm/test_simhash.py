import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from newsloom.llm import queries, simhash
from newsloom.llm.golay import find_nearby_codewords
from newsloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_near_duplicate_edges,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, rows, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_hamming_components(nodes, distance):
    pairs = combinations(set(nodes), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    return reference_components(nodes, edges)


def reference_groups(pairs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in pairs]
    components = reference_hamming_components([fp for _, fp in fingerprints], 3)
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def actual_and_expected_components(spark, fingerprints, distance):
    nodes = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges_df = build_near_duplicate_edges(
        spark.createDataFrame(pa.table({"node": nodes})), distance
    )
    return reference_components(
        nodes.tolist(), collect_tuples(edges_df)
    ), reference_hamming_components(nodes.tolist(), distance)


def test_words_within_hamming_distance_two_share_a_golay_index():
    flip_masks = (
        np.array([1 << a ^ 1 << b for a, b in combinations(range(24), 2)]) % 2**23
    )
    for word in random.Random(6).sample(range(2**23), 100):
        base_indices = find_nearby_codewords(np.array([word]))[1]
        positions, indices = find_nearby_codewords(word ^ flip_masks)
        assert len(base_indices) in (1, 6)
        assert set(positions[np.isin(indices, base_indices)]) == set(
            range(len(flip_masks))
        )


@pytest.mark.parametrize("distance", [3, 5])
def test_blocking_keys_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(7)
    bases = [rng.getrandbits(64) for _ in range(500)]
    flips = (rng.sample(range(64), distance + (n % 4 == 0)) for n in range(500))
    variants = [
        base ^ sum(1 << bit for bit in bits)
        for base, bits in zip(bases, flips, strict=True)
    ]
    actual, expected = actual_and_expected_components(spark, bases + variants, distance)
    assert actual == expected


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 64)
    monkeypatch.setattr("newsloom.operators.skew.BROADCAST_ROWS", broadcast_keys)
    rng = random.Random(8)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(20, 64), 4)) for _ in range(400)
    }
    actual, expected = actual_and_expected_components(spark, fingerprints, 3)
    assert actual == expected


def test_handles_edge_cases_transitive_matches_and_conflicting_columns(
    spark, many_tasks
):
    base = generate_text("base", 600)
    docs = [
        *edge_case_documents(),
        *((n, f"{base} edit{n % 10}") for n in range(30)),
        (None, base),
    ]
    docs_df = corpus(spark, docs, CONFLICTING_COLUMNS)
    expected = reference_groups(docs)
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in collect_tuples(find_near_duplicate_groups(docs_df))
    ]
    assert Counter(actual) == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")] == [
        None,
        -7,
        0,
        900,
        903,
        904,
        905,
        905,
    ]


def test_handles_empty_input(spark):
    assert not rows(find_near_duplicate_groups(corpus(spark, [])))


def test_query_matches_all_pairs_comparison(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_exported_rows(data_dir, "documents")
    ]
    expected = sorted(
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(docs)
    )
    assert collect_tuples(queries.run_simhash_grouping(spark, data_dir)) == expected

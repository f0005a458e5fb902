import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from newsloom.llm import queries
from newsloom.llm.batches import to_bytes_and_offsets
from newsloom.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunker,
    compute_gear_hashes,
    deduplicate_chunks,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, rows, collect_tuples


def split_into_chunks(*texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts, pa.string()))
    return [data[a:b].tobytes() for a, b in pairwise(Chunker().bounds(data, offsets))]


def reference_chunk_dedup(pairs):
    seen = set()
    for doc_id, text in sorted(pairs):
        mask = ""
        for chunk in split_into_chunks(text):
            mask += ("x" if chunk in seen else ".") * len(chunk)
            seen.add(chunk)
        mask = re.sub("x{64,}", lambda match: "-" * len(match[0]), mask)
        retained = (
            byte for byte, flag in zip(text.encode(), mask, strict=True) if flag != "-"
        )
        yield doc_id, bytes(retained).decode()


def test_gear_hash_matches_rolling_reference():
    data = generate_text(1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (rolling_hash << 1) + int(GEAR_TABLE[byte]) & 0xFFFF
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_bounded_valid_utf8_and_independent_of_batching():
    texts = [generate_text(1), "", "日" * 999, "ab", generate_text(2, 900), "a" * 700]
    batch_chunks = split_into_chunks(*texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)
    assert max(map(len, batch_chunks)) <= Chunker().max_bytes + 3


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3, 2000)
    assert (
        len(
            set(split_into_chunks(text[:5000] + "inserted" + text[5000:]))
            - set(split_into_chunks(text))
        )
        <= 3
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark, many_tasks):
    docs = [
        (
            n,
            f"{generate_text(n)[: 300 + n]} {generate_text(f'shared {n % 50}', 51)} {generate_text(-n - 1000)}",
        )
        for n in range(150)
    ]
    deduped_df = deduplicate_chunks(corpus(spark, docs))
    assert collect_tuples(deduped_df, "doc_id", "n_removed > 0") == [
        (n, n >= 50) for n in range(150)
    ]
    assert collect_tuples(deduped_df, "doc_id", "text") == list(
        reference_chunk_dedup(docs)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = [*edge_case_documents(), (None, generate_text("twice"))]
    actual = rows(deduplicate_chunks(corpus(spark, docs, CONFLICTING_COLUMNS)))
    assert sorted(row["text"] for row in actual) == sorted(
        [t or "" for _, t in docs[:-1]] + [""]
    )
    assert [row["doc_id"] for row in actual if row["n_removed"]] == [None]
    assert not rows(deduplicate_chunks(corpus(spark, [])))


def test_query_matches_sequential_dedup_in_id_order(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_exported_rows(data_dir, "documents")
    ]
    deduped_df = queries.run_chunk_dedup(spark, data_dir)
    assert collect_tuples(deduped_df, "doc_id", "text") == list(
        reference_chunk_dedup(docs)
    )

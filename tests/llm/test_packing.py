import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsloom.llm import queries
from newsloom.llm.packing import assemble_sequences, pack_pieces
from newsloom.llm.packing_plan import (
    build_knapsack_table,
    plan_sequences,
    solve_packing_lp,
)
from newsloom.llm.tokens import Vocabulary, tokenize_into_pieces
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import read_exported_rows, rows


def reference_pieces(pairs, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    for doc_id, text in pairs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_contiguous_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def count_planned_lengths(plan, capacity):
    return sum(
        np.bincount(pattern, minlength=capacity + 1) * count
        for pattern, count in plan.items()
    )


def test_knapsack_matches_recursive_reference():
    prices = np.append(0, np.random.default_rng(0).random(12) * np.arange(1, 13))

    def max_value(capacity):
        return max(
            (prices[n] + max_value(capacity - n) for n in range(1, capacity + 1)),
            default=0,
        )

    assert build_knapsack_table(prices) == pytest.approx(
        [max_value(capacity) for capacity in range(13)]
    )


@pytest.mark.parametrize("pieces", [1, 300, 30_000, 10**12])
def test_plan_packs_each_piece_once_with_little_padding(pieces):
    weights = np.exp(-np.square(np.log(np.arange(1, 257) / 50)))
    histogram = np.append(
        0, np.random.default_rng(1).multinomial(pieces, weights / weights.sum())
    )
    plan = plan_sequences(histogram)
    assert count_planned_lengths(solve_packing_lp(histogram), 256) == pytest.approx(
        histogram, rel=1e-5
    )
    assert count_planned_lengths(plan, 256).tolist() == histogram.tolist()
    assert max(map(sum, plan)) <= 256
    assert plan.total() <= 1.003 * (histogram @ np.arange(257)) / 256 + 2


def test_linear_program_outperforms_greedy_packing():
    # Greedy longest-first packing needs 11,000 sequences for this input.
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert plan_sequences(histogram).total() == 9000


def test_packs_medium_pieces_efficiently_without_short_pieces():
    # Greedy longest-first packing needs 4% more sequences than the token-count lower bound.
    lengths = np.random.default_rng(0).integers(40, 130, 100_000)
    assert (
        plan_sequences(np.bincount(lengths, minlength=257)).total()
        < 1.001 * lengths.sum() / 256
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer_on_edge_cases(spark, monkeypatch, name):
    monkeypatch.setattr("newsloom.llm.batches.SLICE_BYTES", 500)
    docs = [*edge_case_documents(), (1, "it's ~ a~b é ́ 1 2 \x1c<|endoftext|>x 12,5%")]
    docs.append((2, "Word word, WORD. Éa, J\u030c. İ. a.. .a <|EndOfText|>. Ⅳ, ß."))
    vocabulary = Vocabulary.installed(name, by_word=name.startswith("word"))
    actual = rows(
        tokenize_into_pieces(corpus(spark, docs, CONFLICTING_COLUMNS), vocabulary, 64)
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        reference_pieces(docs, name, 64)
    )


def test_handles_skewed_lengths_duplicate_rows_and_conflicting_columns(
    spark, many_tasks
):
    lengths = [7] * 400 + random.Random(5).choices(range(1, 33), k=600)
    pieces_df = corpus(
        spark,
        [(n, None) for n in lengths],
        [*CONFLICTING_COLUMNS, "offset"],
        key="length",
    )
    packed = rows(pack_pieces(pieces_df, 32))
    assert Counter(row["length"] for row in packed) == Counter(lengths)
    assert count_contiguous_sequences(packed, 32) <= 1.03 * sum(lengths) / 32
    assert not rows(pack_pieces(pieces_df.limit(0), 32))


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        pack_pieces(corpus(spark, [(length, None)], key="length"), 32)


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs = [(n, generate_text(n, 3 * n)) for n in range(20)]
    name = "word_bpe_49k.json"
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(spark, docs), Vocabulary.installed(name), 64), 64
    )
    restored = Counter()
    for sequence in rows(assemble_sequences(packed_df)):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])[:-1]
        )
        restored.update(zip(sequence["doc_ids"], map(bytes, pieces), strict=True))
    assert restored == Counter(
        (piece[0], piece[-1]) for piece in reference_pieces(docs, name, 64)
    )


def test_query_packs_corpus_efficiently(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_exported_rows(data_dir, "documents")
    ]
    pieces = reference_pieces(docs, "word_bpe_49k.json", 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    packed = rows(queries.run_sequence_packing(spark, data_dir))
    assert sorted(tuple(row.values())[:5] for row in packed) == sorted(expected)
    assert (
        count_contiguous_sequences(packed, 2048)
        <= sum(row["length"] for row in packed) / 2048 + 3
    )

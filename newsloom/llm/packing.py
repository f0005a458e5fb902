"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces of equal length are interchangeable, so :mod:`newsloom.llm.packing_plan` needs only the
length histogram. The n-th piece of each length is assigned to the plan's n-th slot of that length.
"""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import to_aliased_columns
from newsloom.llm.corpus import unpack_rows
from newsloom.llm.packing_plan import plan_sequences
from newsloom.operators.ordering import over
from newsloom.session import materialize

_PLACEMENT_SCHEMA = (
    "length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence BIGINT,"
    " first_sequence BIGINT, first_offset BIGINT"
)


def _build_placements(plan: Counter) -> list[tuple[int, ...]]:
    """Build one ``_PLACEMENT_SCHEMA`` row per distinct length in each configuration."""
    placements = []
    next_rank = defaultdict(int)
    sequence_id = 0
    for config, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(config).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * num_sequences,
            )
            placements.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += num_sequences
    return placements


def _build_length_histogram(counts_df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_df.groupBy(length_bin).sum("pieces").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and a start ``offset`` for its ``length`` tokens.

    Sequence ids start at 0, and pieces are contiguous from offset 0 within each sequence.
    Duplicate rows count as separate pieces. Pieces of equal length are assigned in input order.
    Raises ``ValueError`` if a length is null, below 1 or above ``capacity``;
    :func:`newsloom.llm.tokens.tokenize_into_pieces` never produces such lengths. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input gives an empty result.
    """
    sorted_df = materialize(
        pieces_df.selectExpr("struct(*) AS row", "CAST(length AS BIGINT) AS length")
        .sortWithinPartitions("length")
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    # Rank each length per partition to avoid skew from sending a frequent length to one task.
    counts_df = materialize(
        sorted_df.groupBy("part", "length").agg(
            *to_aliased_columns(pieces="count(*)", last_serial="max(serial)")
        )
    )
    rank_offsets_df = counts_df.selectExpr(
        "part",
        "length",
        f"sum(pieces) {over(['length'], ['part'])} - 1 - last_serial AS shift",
    )
    ranked_df = sorted_df.join(rank_offsets_df, ["part", "length"]).selectExpr(
        "*", "serial + shift AS rank"
    )

    # Safe to broadcast: the plan has a few configurations per length and phase at any input size.
    plan = plan_sequences(_build_length_histogram(counts_df, capacity))
    placements_df = F.broadcast(
        pieces_df.sparkSession.createDataFrame(
            _build_placements(plan), _PLACEMENT_SCHEMA
        )
    )
    assigned_df = ranked_df.join(placements_df, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return unpack_rows(
        assigned_df,
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces to one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, string(ids) AS ids)))"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(*to_aliased_columns(pieces=pieces_expr))
        .selectExpr(
            "sequence_id",
            "binary(array_join(pieces.ids, '')) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )

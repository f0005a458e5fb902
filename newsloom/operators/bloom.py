"""A blocked Bloom filter stored as a table, so that no single node has to hold all of it."""

import math

from pyspark.sql import DataFrame

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns

FILTER = schemas.build_schema(
    block=schemas.LONG, blocks=schemas.LONG, bits=schemas.BINARY
)

# The bitmap size used by Spark's bitmap aggregate functions.
BLOCK_BITS = 32768

# 16 bits and 7 hashes per value give a false positive rate of about 1 in 1,400.
BITS_PER_VALUE = 16
NUM_HASHES = 7

_BIT_POSITIONS = [
    f"CAST(pmod(xxhash64(code, {i}), {BLOCK_BITS}) AS INT)" for i in range(NUM_HASHES)
]


def _block_hash_exprs(column: str, num_blocks: int) -> list[str]:
    """Return SQL for a value's ``block`` and ``code``, an independent hash for its bit positions."""
    return [
        f"pmod(xxhash64(1, {column}), {num_blocks}L) AS block",
        f"xxhash64(2, {column}) AS code",
    ]


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's distinct values. Each value sets bits in one block."""
    distinct_count = df.selectExpr(f"approx_count_distinct({column})").first()[0]
    num_blocks = max(1, math.ceil(distinct_count * BITS_PER_VALUE / BLOCK_BITS))
    # Repartition by block first; otherwise every task would build a partial bitmap for each block.
    bit_positions = (
        df.selectExpr(*_block_hash_exprs(column, num_blocks))
        .distinct()
        .repartition("block")
        .selectExpr("block", f"explode(array({', '.join(_BIT_POSITIONS)})) AS position")
    )
    return bit_positions.groupBy("block").agg(
        *to_aliased_columns(
            blocks=f"{num_blocks}L", bits="bitmap_construct_agg(position)"
        )
    )


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Flag whether each row's value might be in the filter. There are no false negatives."""
    num_blocks = bloom_filter.selectExpr("coalesce(max(blocks), 1)").first()[0]
    bit_checks = [
        f"getbit(CAST(conv(hex(substr(bits, CAST({position} DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), "
        f"{position} % 8) = 1"
        for position in _BIT_POSITIONS
    ]
    joined = df.selectExpr("*", *_block_hash_exprs(column, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return joined.selectExpr(
        *df.columns, f"coalesce({' AND '.join(bit_checks)}, false) AS {output_col}"
    )

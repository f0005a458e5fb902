"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards. Adding shard ``n`` moves about one
in ``n + 1`` keys, all of them to the new shard.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import let, to_aliased_columns, struct
from newsloom.llm.corpus import unpack_rows
from newsloom.operators.ordering import with_global_row_number
from newsloom.session import materialize

# Limits the size of the broadcast table of shard offsets.
MAX_SHARDS = 1_000_000

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = f"{2**32 - 1}L"


def _next_lcg_state(state: str) -> str:
    """Build SQL for ``state * _LCG_MULTIPLIER + 1`` mod 2^64, in 32-bit halves to avoid overflow."""
    multiplier_high, multiplier_low = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    multiplier_low -= 2**31
    state_high = f"shiftright({state}, 32)"
    state_low = f"({state} & {_LOW_32_BITS_MASK})"
    result_low = f"({state_low} * {multiplier_low}L + 1)"
    result_high = f"shiftright({result_low}, 32) + {state_high} * {multiplier_low}L + {state_low} * {multiplier_high}L"
    return f"shiftleft({result_high}, 32) | ({result_low} & {_LOW_32_BITS_MASK})"


def jump_hash(key: str, num_shards: int) -> str:
    """Build SQL for the zero-based shard of a 64-bit ``key``."""
    next_shard = (
        "floor((walk.next + 1) * (2147483648D / (shiftrightunsigned(drawn, 33) + 1)))"
    )
    jump = let(
        "drawn",
        _next_lcg_state("walk.state"),
        struct(state="drawn", shard="walk.next", next=next_shard),
    )
    # A key takes about ln(num_shards) jumps but may take one per shard, and SQL has no early exit.
    # Two nested loops cover the worst case with only about 2 * sqrt(num_shards) no-op iterations.
    iterations = f"sequence(0, {math.isqrt(num_shards)})"

    def build_loop(initial: str, step: str) -> str:
        guarded_step = f"IF(walk.next < {num_shards}, {step}, walk)"
        return f"aggregate({iterations}, {initial}, (walk, turn) -> {guarded_step})"

    initial_state = struct(state=key, shard="-1L", next="0L")
    return f"CAST({build_loop(initial_state, build_loop('walk', jump))}.shard AS INT)"


def shard_for_key(key: str, num_shards: int) -> str:
    """Build SQL for the shard of a key of any type, hashed as a string so type widening is safe."""
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    return jump_hash(f"xxhash64(CAST({key} AS STRING))", num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Slots are ordered by a hash of the key, giving a reproducible pseudorandom order. Rows with equal
    keys, including nulls, share a shard and take adjacent slots in arbitrary order. No task sorts a
    whole shard. Existing ``shard`` and ``slot`` columns are replaced, and empty input stays empty.
    """
    sharded_df = df.selectExpr(
        "struct(*) AS row",
        f"{shard_for_key(key, num_shards)} AS shard",
        f"xxhash64('slot', CAST({key} AS STRING)) AS draw",
        "monotonically_increasing_id() AS tie",
    )
    # The tiebreaker spreads a hot key across tasks. Materialize it so retries see the same values.
    numbered_df = with_global_row_number(
        materialize(sharded_df), ["shard", "draw", "tie"], "place"
    )
    shard_offsets = numbered_df.groupBy("shard").agg(
        *to_aliased_columns(first_place="min(place)")
    )
    joined_df = numbered_df.join(F.broadcast(shard_offsets), "shard")
    return unpack_rows(joined_df, shard="shard", slot="place - first_place")


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that adding shards would move, with their ``shard`` and ``grown_shard``."""
    assignments = df.select(
        *to_aliased_columns(
            row="struct(*)",
            old=shard_for_key(key, num_shards),
            new=shard_for_key(key, new_num_shards),
        )
    )
    return unpack_rows(assignments.filter("old != new"), shard="old", grown_shard="new")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard; each file holds a range of slots."""
    sharded_df = assign_shards(df, num_shards, key)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

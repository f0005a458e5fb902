"""Join and scan helpers for skewed keys, small batches and under-partitioned inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators import bloom
from newsloom.session import materialize_with_metrics, get_shuffle_partitions

# Maximum number of rows to broadcast from a narrow table.
BROADCAST_ROWS = 1_000_000

# Maximum number of Bloom filter blocks to broadcast (64 MB, about 30 million keys).
BROADCAST_BLOCKS = 16_384


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Feed text compresses so well that a few megabytes can take seconds to parse. Inputs that
    already use most cores are returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``_salt`` column with as many possible values as there are shuffle partitions.

    The salt is a hash rather than a random number, so it is deterministic across task retries.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return rows.selectExpr(
        "*", f"CAST(pmod(xxhash64({salt_by}), {num_salts}) AS INT) AS _salt"
    )


def _prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter ``rows`` by the keys of a materialized ``lookup``, without shuffling ``rows``.

    All matching rows are kept, but the result may include false positives.
    """
    # Equal values of different types have different hashes.
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return rows
    key_hash = f"xxhash64({', '.join(keys)})"
    bloom_filter, metrics = materialize_with_metrics(
        bloom.build_filter(lookup, key_hash), blocks="count(*)"
    )
    if metrics["blocks"] > BROADCAST_BLOCKS:
        return rows
    keyed = rows.selectExpr("struct(*) AS whole", f"{key_hash} AS key")
    probed = bloom.with_membership(keyed, "key", F.broadcast(bloom_filter), "possible")
    return probed.filter("possible").select("whole.*")


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    screen: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup``, which has few rows per key, using salted keys.

    Each ``lookup`` row is replicated only to the salts that occur for its key, so the work stays
    proportional to ``rows`` and hot keys do not need to be known in advance.

    With ``screen``, an inner join first prefilters ``rows`` with a Bloom filter of the lookup
    keys. This helps when many rows have no match and ``lookup`` is materialized.
    """
    if screen and how == "inner":
        rows = _prefilter_by_keys(rows, lookup, keys)
    salted = with_salt(rows, salt_by)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup`` if its row count ``size`` allows, else use :func:`salted_lookup`."""
    if size <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_lookup(rows, lookup, keys, salt_by, how)


def tiered_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    frequency: str,
    size: str,
    keys: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Join skewed ``rows`` to a materialized ``lookup`` of any size that has one row per key.

    The highest-``frequency`` keys are broadcast up to the row limit, each counting as ``size``
    narrow rows, so most ``rows`` avoid a shuffle. The rest go through :func:`salted_lookup`,
    salted by ``salt_by`` and Bloom-filtered so that few unmatched rows are shuffled.
    """
    # Four tiers per doubling of frequency, so there are at most a few hundred.
    tier_expr = f"floor(4 * log2(greatest({frequency}, 1)))"
    tier_sizes = lookup.groupBy(*to_aliased_columns(tier=tier_expr)).agg(
        *to_aliased_columns(size=f"sum({size})")
    )
    broadcast_budget = BROADCAST_ROWS
    for tier, tier_size in sorted(tier_sizes.collect(), reverse=True):
        broadcast_budget -= tier_size
        if broadcast_budget < 0:
            hot_lookup = F.broadcast(lookup.filter(f"{tier_expr} > {tier}"))
            remaining_rows = rows.join(hot_lookup, list(keys), "left_anti")
            cold_lookup = lookup.filter(f"{tier_expr} <= {tier}")
            cold_matches = salted_lookup(
                remaining_rows, cold_lookup, keys, salt_by, "inner", True
            )
            return rows.join(hot_lookup, list(keys)).unionByName(cold_matches)
    return rows.join(F.broadcast(lookup), list(keys))


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose keys occur in ``batch``.

    An outer or anti join from the batch would shuffle the whole table, because Spark can only
    broadcast the other side. A semi join lets it broadcast the batch keys if they are small enough.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")

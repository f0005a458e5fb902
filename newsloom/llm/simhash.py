"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Two fingerprints within Hamming distance ``d`` agree on one of ``d + 1`` blocks. One of two 23-bit
segments outside that block then differs in at most two bits, so both fingerprints decode it to a
common Golay index. A key combines the block's value with that index, 28 bits for ``d = 3``: every
near-duplicate pair shares a key, and few other pairs do.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, product, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from newsloom.functions.expressions import to_aliased_columns
from newsloom.llm.batches import slice_text_batches
from newsloom.llm.corpus import DOCUMENT_KEY_TYPE, with_document_key, unpack_rows
from newsloom.llm.golay import INDEX_BITS, WORD_BITS, find_nearby_codewords
from newsloom.operators.graphs import contract, with_component
from newsloom.operators.skew import repartition_small_scan, broadcast_or_salted_lookup
from newsloom.session import materialize, materialize_with_metrics

# Two segments that each tolerate two differing bits find every pair up to this Hamming distance.
MAX_DISTANCE = 5

# Maximum fingerprints compared under one key. Larger buckets are split without losing any pairs.
BUCKET_SIZE = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [compute_simhash(text, words) for text in texts], np.uint64
        )
        yield pa.record_batch(
            {"document": batch["document"], "node": fingerprints.view(np.int64)}
        )


def _generate_golay_keys(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    num_blocks = max(distance + 1, 4)
    width = 64 // num_blocks
    for batch in batches:
        nodes = batch["node"].to_numpy()
        bits = nodes.view(np.uint64)
        for table, (block, segment) in enumerate(product(range(num_blocks), range(2))):
            rotated = (bits >> block * width | bits << (64 - block * width) % 64).view(
                np.int64
            )
            word = rotated >> width + segment * WORD_BITS
            word &= (1 << min(WORD_BITS, 64 - width - segment * WORD_BITS)) - 1
            row, index = find_nearby_codewords(word)
            key_prefix = table << width | rotated[row] & (1 << width) - 1
            yield pa.record_batch(
                {"key": key_prefix << INDEX_BITS | index, "node": nodes[row]}
            )


def _find_near_pairs(
    batches: Iterable[pd.DataFrame], distance: int
) -> Iterator[pd.DataFrame]:
    for batch in filter(len, batches):
        sizes = batch["nodes"].map(len).to_numpy()
        nodes = np.concatenate(batch["nodes"].to_numpy())
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(nodes))
        for offset in range(1, sizes.max()):
            left = left[left + offset < bucket_end[left]]
            a, b = nodes[left], nodes[left + offset]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            if is_match.any():
                yield pd.DataFrame({"a": a[is_match], "b": b[is_match]})


def _build_verified_edges(members: DataFrame, distance: int) -> DataFrame:
    """Contract each bucket's matching pairs into node-to-root edges, without shuffling the pairs."""
    buckets = members.groupBy("key").agg(
        *to_aliased_columns(nodes="collect_list(node)")
    )
    node_roots = buckets.where("size(nodes) > 1").mapInPandas(
        lambda batches: contract(_find_near_pairs(batches, distance)),
        "node BIGINT, root BIGINT",
    )
    return node_roots.where("node != root").selectExpr("node AS a", "root AS b")


def _split_buckets(members: DataFrame, distance: int) -> DataFrame:
    """Split buckets on ``distance + 1`` parts of their ``varying`` bits; a match agrees on one."""
    bit_positions = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    part_positions = f"filter({bit_positions}, (bit, n) -> n % {distance + 1} = part)"
    mask = f"aggregate({part_positions}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    parts = members.selectExpr("*", f"explode(sequence(0, {distance})) AS part")
    return parts.selectExpr(f"xxhash64(key, part, node & {mask}) AS key", "node")


def build_near_duplicate_edges(nodes: DataFrame, distance: int) -> DataFrame:
    """Build edges ``(a, b)`` between the distinct fingerprints in the ``node`` column.

    The edges yield the same connected components as the full set of pairs within ``distance``.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE}")
    generate_keys = partial(_generate_golay_keys, distance=distance)
    members = nodes.select("node").mapInArrow(generate_keys, "key BIGINT, node BIGINT")
    edge_dfs = []
    while True:
        buckets = members.groupBy("key").agg(
            *to_aliased_columns(size="count(*)", varying="bit_or(node) ^ bit_and(node)")
        )
        oversized_buckets, metrics = materialize_with_metrics(
            buckets.where(f"size > {BUCKET_SIZE}").drop("size"), keys="count(*)"
        )
        if not metrics["keys"]:
            return reduce(
                DataFrame.union, edge_dfs, _build_verified_edges(members, distance)
            )
        members = broadcast_or_salted_lookup(
            members, oversized_buckets, metrics["keys"], ["key"], "node", "left"
        )
        edge_dfs.append(
            _build_verified_edges(members.where("varying IS NULL"), distance)
        )
        members = materialize(
            _split_buckets(members.where("varying IS NOT NULL"), distance)
        )


class _DuplicateGroups(NamedTuple):
    """Each row's fingerprint, each fingerprint's component, and each component's representative."""

    printed: DataFrame
    linked: DataFrame
    leaders: DataFrame


def _build_duplicate_groups(
    documents: DataFrame, words: int, distance: int
) -> _DuplicateGroups:
    texts = repartition_small_scan(with_document_key(documents).drop("row"))
    schema = f"document {DOCUMENT_KEY_TYPE}, node BIGINT"
    fingerprints = materialize(
        texts.mapInArrow(partial(_fingerprint_batches, words=words), schema)
    )
    min_document = "min_by(document, struct(document.doc_id IS NULL, document))"
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            *to_aliased_columns(document=min_document, rows="count(*)")
        )
    )
    components = with_component(
        nodes, build_near_duplicate_edges(repartition_small_scan(nodes), distance)
    )
    representatives = components.groupBy("component").agg(
        *to_aliased_columns(document=min_document, rows="sum(rows)")
    )
    return _DuplicateGroups(
        fingerprints, components.select("node", "component"), representatives
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Groups are connected components, with edges between fingerprints at most ``max_distance`` bits
    apart. A group's id is its smallest ``doc_id``, which is null only if all of its ids are. Null,
    empty and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows each get
    a result, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, components, representatives = _build_duplicate_groups(
        documents, shingle_words, max_distance
    )
    # Most rows are singletons that use their own id, so only larger groups need a lookup.
    group_ids, group_metrics = materialize_with_metrics(
        representatives.where("rows > 1").selectExpr(
            "component", "document.doc_id AS name"
        ),
        n="count(*)",
    )
    node_groups, node_metrics = materialize_with_metrics(
        broadcast_or_salted_lookup(
            components, group_ids, group_metrics["n"], ["component"], "node"
        ),
        n="count(*)",
    )
    return broadcast_or_salted_lookup(
        fingerprints, node_groups, node_metrics["n"], ["node"], "document", "left"
    ).selectExpr(
        "document.doc_id",
        "node AS fingerprint",
        "coalesce(name, document.doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group.

    Ties on id are broken by text hash. If the texts are also equal, an arbitrary row is kept.
    """
    representatives = _build_duplicate_groups(
        documents, shingle_words, max_distance
    ).leaders
    deduplicated_df = (
        with_document_key(documents).drop("text").dropDuplicates(["document"])
    )
    return unpack_rows(deduplicated_df.join(representatives, "document", "left_semi"))

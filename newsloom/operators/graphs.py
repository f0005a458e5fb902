"""Graph operators: connected components and weighted PageRank."""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns
from newsloom.operators.ordering import over
from newsloom.operators.skew import broadcast_or_salted_lookup, salted_lookup, with_salt
from newsloom.session import materialize, materialize_with_metrics

# Number of edges a task contracts at once, which bounds its memory usage.
LINKS_PER_CHUNK = 1_000_000

# A level with at most this many edges is contracted in a single task, making it the final level.
LAST_LEVEL_LINKS = 100_000

# Maximum number of scores to broadcast to the edges. Above this, a salted shuffle join is used.
BROADCAST_SCORES = 500_000


def build_chain_links(members: DataFrame, max_gap: int = 0) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that share a key and are at most ``max_gap`` apart.

    ``members`` has ``key``, ``node`` and an integer ``time``. Linking only nodes that are adjacent
    in time yields the same components as linking all pairs. Nodes are first chained within salted
    time buckets that span at most the gap. Only the chain endpoints are then grouped by key alone;
    the other rows stay salted. Keys are shuffled as 128-bit hashes.
    """
    salted = with_salt(members, "node").selectExpr(
        "xxhash64(1, key) AS high", "xxhash64(2, key) AS low", "node", "time", "_salt"
    )
    period = f"time - pmod(time, {max_gap + 1}L)"
    bucket_window = over(["high", "low", "period", "_salt"], ["time", "node"])
    chained = salted.selectExpr("*", f"{period} AS period").selectExpr(
        "* EXCEPT (period, _salt)",
        f"lag(node) {bucket_window} AS before",
        f"IF(lag(node) {bucket_window} IS NULL OR lead(node) {bucket_window} IS NULL, NULL, _salt) AS lane",
    )
    merge_window = over(["high", "low", "lane"], ["time", "node"])
    neighbour_expr = f"IF(time - lag(time) {merge_window} <= {max_gap}L, lag(node) {merge_window}, NULL)"
    return (
        chained.selectExpr("node AS a", "before", f"{neighbour_expr} AS across")
        .selectExpr("a", "explode(array(before, nullif(across, before))) AS b")
        .where("a != b")
    )


def _iter_chunks(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= size:
            yield pd.concat(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer)


def contract(batches: Iterable[pd.DataFrame], seed: int = 0) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-hash node reachable within its chunk of edges."""
    for edges in _iter_chunks(batches, LINKS_PER_CHUNK):
        codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        nodes = nodes[hash_order]
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``, using a member as the component ID.

    Each task contracts its own edges. When tasks assign different roots to a node, those roots are
    linked to form the next, smaller graph. Roots are chosen with a new hash seed at each level, so
    even a long chain shrinks by a constant factor, and a high-degree node costs one row per task.
    """
    node_type, levels = edges.schema["a"].dataType, []
    schema = schemas.build_schema(node=node_type, root=node_type)
    # Rebalancing co-locates a node's edges but still splits high-degree nodes across tasks.
    edges = edges.hint("rebalance", "b")
    for seed in count():
        roots = edges.mapInPandas(partial(contract, seed=seed), schema)
        component_expr = f"min_by(root, struct(xxhash64(root, {seed}), root)) OVER (PARTITION BY node)"
        level, metrics = materialize_with_metrics(
            roots.selectExpr("*", f"{component_expr} AS component").distinct(),
            nodes="count_if(root = component)",
            disputed="count_if(root != component)",
        )
        levels.append((level.where("root = component").drop("root"), metrics["nodes"]))
        if not metrics["disputed"]:
            break
        edges = level.where("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        is_last = metrics["disputed"] <= LAST_LEVEL_LINKS
        edges = edges.repartition(1) if is_last else edges.hint("rebalance", "b")

    labels, label_count = levels.pop()
    for level, node_count in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        merged = broadcast_or_salted_lookup(
            level, parent_labels, label_count, ["component"], "node", "left"
        )
        labels = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
        label_count = node_count
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes`` and materialize. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return materialize(
        labelled.withColumn("component", F.expr("coalesce(component, node)"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank ``(node, score)`` over ``edges`` ``(sender, receiver, weight)``.

    Each score is a shared base score plus the node's incoming contributions, so only receivers are
    tracked between iterations. The remaining mass belongs to dangling nodes and is spread evenly.
    """
    node_count = nodes.count()
    out_weights = edges.groupBy("sender").agg(*to_aliased_columns(total="sum(weight)"))
    transitions = materialize(
        with_salt(
            salted_lookup(edges, out_weights, ["sender"], "receiver"), "receiver"
        ).selectExpr("sender AS node", "_salt", "receiver", "weight / total AS share")
    )
    # Replicate each sender's score only to the salts that its edges use.
    get_sender_salts = cache(
        lambda: materialize(transitions.select("node", "_salt").distinct())
    )
    contributions = nodes.limit(0).selectExpr("node", "0D AS received")
    base_score, receiver_count = 1 / max(node_count, 1), 0

    def build_score_expr() -> str:
        return f"({base_score!r}D + {damping!r}D * coalesce(received, 0D))"

    for _ in range(iterations if node_count else 0):
        if receiver_count <= BROADCAST_SCORES:
            scored = transitions.join(F.broadcast(contributions), "node", "left")
        else:
            scored = transitions.join(
                get_sender_salts().join(contributions, "node"),
                ["node", "_salt"],
                "left",
            )
        by_receiver = scored.groupBy(F.expr("receiver AS node"))
        contributions, metrics = materialize_with_metrics(
            by_receiver.agg(
                *to_aliased_columns(received=f"sum(share * {build_score_expr()})")
            ),
            receivers="count(*)",
            passed_on="coalesce(sum(received), 0D)",
        )
        receiver_count = metrics["receivers"]
        base_score = (1 - damping * metrics["passed_on"]) / node_count
    return nodes.join(contributions, "node", "left").selectExpr(
        "node", f"{build_score_expr()} AS score"
    )

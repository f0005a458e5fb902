import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from newsloom import schemas
from newsloom.analytics import stories
from newsloom.operators import graphs
from newsloom.operators.medallion import clean_deliveries
from newsloom.queries import insights
from newsloom.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    at,
    make_bronze_row,
    enrichment,
    rows,
    run_sql,
    collect_tuples,
)

LINKS_SCHEMA = schemas.build_schema(a=schemas.LONG, b=schemas.LONG)


def group_by_label(pairs):
    """Group ``(member, label)`` pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_components(edges):
    """Compute connected components by merging node sets one edge at a time."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


GRAPHS = {
    "long chain": [(n, n + 1) for n in range(1500)],
    "hub": [(0, n) for n in range(1, 800)] + [(900, 901)],
    "random": [tuple(random.Random(n).sample(range(900), 2)) for n in range(500)],
    "empty": [],
}


@pytest.mark.parametrize("small", [0, 100])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_across_many_partitions(
    spark, many_tasks, monkeypatch, shape, small
):
    monkeypatch.setattr(graphs, "LAST_LEVEL_LINKS", small)
    monkeypatch.setattr("newsloom.operators.skew.BROADCAST_ROWS", small)
    edges = GRAPHS[shape]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], LINKS_SCHEMA
    )
    assert group_by_label(
        collect_tuples(graphs.connected_components(edges_df))
    ) == reference_components(edges)


def test_hot_key_produces_about_one_edge_per_member(spark):
    members_df = spark.range(5000).selectExpr(
        "'hot' AS key", "id AS node", "0L AS time"
    )
    edges = collect_tuples(graphs.build_chain_links(members_df))
    assert len(edges) < 5100
    assert len({node for edge in edges for node in edge}) == 5000


def test_aliases_match_transitively_on_non_blank_urls_and_titles(spark):
    bronze = [
        make_bronze_row("a", 1, url="u1", title="one"),
        make_bronze_row("b", 2, url="u1", title="two"),
        make_bronze_row("b", 3, url="u2", title=" three "),
        make_bronze_row("c", 4, url="u3", title="three"),
        make_bronze_row("d", 5, url="u4", title="three", source="elsewhere"),
        make_bronze_row("e", 6, url="", title=""),
        make_bronze_row("f", 7, url="", title=""),
    ]
    actual_df = stories.find_alias_groups(
        create_local_df(spark, bronze, schemas.BRONZE),
        create_local_df(
            spark, [enrichment(article_id) for article_id in "bcz"], schemas.ENRICHMENTS
        ),
    )
    assert collect_tuples(actual_df) == [
        (article_id, "a", 3, 2) for article_id in "abc"
    ] + [(n, n, 1, 0) for n in "def"]


@pytest.mark.parametrize(
    ("vocabulary", "sizes"), [(14, [0, 2, 3, 4, 5]), (400, [3, 8, 25, 40])]
)
def test_story_clusters_match_pairwise_reference(spark, many_tasks, vocabulary, sizes):
    rng = random.Random(3)
    keyword_lists = [
        rng.sample(range(vocabulary), rng.choice(sizes)) for _ in range(70)
    ]
    articles = {
        f"a{index:03}": (rng.randrange(-20, 20) * 12, set(rng.choice(keyword_lists)))
        for index in range(140)
    }
    silver = [
        {"article_id": article_id, "published": at(hours=h)}
        for article_id, (h, _) in articles.items()
    ]
    enrichments = [
        enrichment(
            article_id,
            keywords=["", *(rng.choice([f" K{k}", f"k{k}"]) for k in keywords)],
        )
        for article_id, (_, keywords) in articles.items()
    ]
    edges = [
        (a, b)
        for a, b in combinations(articles, 2)
        if abs(articles[a][0] - articles[b][0]) <= 24
        and len(articles[a][1] & articles[b][1]) >= 3
    ]
    actual_df = stories.cluster_stories(
        create_local_df(spark, silver, schemas.SILVER),
        create_local_df(spark, enrichments, schemas.ENRICHMENTS),
    )
    expected = reference_components(
        edges + [(article_id, article_id) for article_id in articles]
    )
    assert 10 < len(expected) < 130
    assert (
        group_by_label(collect_tuples(actual_df, "article_id", "story_id")) == expected
    )


def reference_influence(deliveries):
    origins, sources_by_article = {}, defaultdict(set)
    for row in sorted(
        deliveries, key=lambda row: (row["ingested_at"], row["kafka_offset"])
    ):
        source = row["source"]
        origins.setdefault(row["article_id"], source)
        sources_by_article[row["article_id"]] |= {source} - {None}
    nodes = set().union(*sources_by_article.values())
    edge_weights = defaultdict(Counter)
    for article_id, origin in origins.items():
        for republisher in (
            sources_by_article[article_id] - {origin} if origin is not None else ()
        ):
            edge_weights[republisher][origin] += 1

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for node, score in scores.items():
            targets = edge_weights.get(node) or Counter(nodes)
            for target, weight in targets.items():
                contributions[target] += score * weight / targets.total()
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    in_degrees = Counter(
        origin for targets in edge_weights.values() for origin in targets
    )
    return [
        {"source": n, "score": scores[n], "carried_by": in_degrees[n]} for n in nodes
    ]


def test_influence_matches_reference_pagerank(spark, any_dir):
    expected = reference_influence(run_sql(any_dir, "silver_normalize").to_pylist())
    assert_same_rows(rows(insights.source_influence(spark, any_dir)), expected)


def test_influence_without_broadcasts_and_with_unknown_sources(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BROADCAST_SCORES", 0)
    deliveries = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "y"), ("b", "x"), ("b", "")]
    deliveries += [("c", ...), ("c", "z"), ("a", ...)]
    bronze = [
        make_bronze_row(article_id, n, source=source)
        for n, (article_id, source) in enumerate(deliveries)
    ]
    bronze_df = create_local_df(spark, bronze, schemas.BRONZE)
    expected = reference_influence(rows(clean_deliveries(bronze_df)))
    assert_same_rows(rows(stories.rank_sources_by_influence(bronze_df)), expected)

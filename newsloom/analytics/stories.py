"""Graph analytics on articles and sources: alias groups, story clustering and syndication."""

from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns
from newsloom.functions.text import normalize_keywords
from newsloom.operators.graphs import build_chain_links, page_rank, with_component
from newsloom.operators.medallion import DELIVERY_ORDER, clean_headers
from newsloom.operators.skew import broadcast_or_salted_lookup, salted_lookup
from newsloom.session import materialize, materialize_with_metrics

# Articles belong to the same story if they share at least this many keywords within 24 hours.
MIN_SHARED_KEYWORDS = 3
MAX_STORY_GAP_MICROS = 24 * 3600 * 1_000_000


def find_alias_groups(bronze: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Group article ids into connected components by shared URL or shared source and title."""
    match_keys = clean_headers(bronze).selectExpr(
        "article_id AS node",
        """explode(array(
            IF(url != '', array(url), NULL),
            IF(source != '' AND title != '', array(source, title), NULL))) AS key""",
        "0L AS time",
    )
    edges = build_chain_links(match_keys.filter("key IS NOT NULL").distinct())
    nodes = bronze.selectExpr("article_id AS node").distinct()
    enriched_flags = enrichments.selectExpr("article_id AS node", "1 AS enriched")
    members = with_component(nodes.join(enriched_flags, "node", "left"), edges)
    groups = members.groupBy("component").agg(
        *to_aliased_columns(
            group_id="min(node)",
            group_size="count(*)",
            group_enriched="count(enriched)",
        )
    )
    return salted_lookup(members, groups, ["component"], "node").selectExpr(
        "node AS article_id", "group_id", "group_size", "group_enriched"
    )


def cluster_stories(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Cluster enriched articles into stories; the lead is the most important, then the earliest."""
    # Use a compact numeric node id, since each article is replicated once per keyword triple.
    articles = materialize(
        silver.join(enrichments, "article_id").selectExpr(
            "article_id",
            "monotonically_increasing_id() AS node",
            "unix_micros(coalesce(published, ingested_at)) AS time",
            f"array_sort({normalize_keywords('keywords')}) AS keywords",
            "source",
            "importance",
        )
    )
    members = with_component(articles.drop("keywords"), _build_story_edges(articles))
    stories = members.groupBy("component").agg(
        *to_aliased_columns(
            story_id="min(article_id)",
            story_size="count(*)",
            story_sources="count(DISTINCT source)",
            lead="min_by(node, struct(-CAST(importance AS BIGINT), time, article_id))",
        )
    )
    return salted_lookup(members, stories, ["component"], "node").selectExpr(
        "article_id",
        "story_id",
        "story_size",
        "story_sources",
        "node = lead AS is_lead",
    )


def _build_story_edges(articles: DataFrame) -> DataFrame:
    """Link articles that share a sorted keyword triple, avoiding pairwise comparison.

    Articles with identical keyword lists are linked on the full list. For differing lists, itemsets
    grow Apriori-style from one keyword to three, pruning those found in no other list close in time.
    """
    eligible = articles.filter(f"size(keywords) >= {MIN_SHARED_KEYWORDS}")
    itemsets = eligible.selectExpr(
        "node",
        "time",
        f"floor(time / {MAX_STORY_GAP_MICROS}) AS day",
        "xxhash64(keywords) AS list",
        "CAST(array() AS ARRAY<STRING>) AS prefix",
        "keywords AS rest",
    )
    for _ in range(MIN_SHARED_KEYWORDS - 1):
        itemsets = _filter_shared_extensions(itemsets).selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        )
        itemsets = itemsets.selectExpr(
            "* EXCEPT (prefix, rest, place, next)",
            "array_append(prefix, next) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
        ).filter(f"size(prefix) + size(rest) >= {MIN_SHARED_KEYWORDS}")
    triples = itemsets.selectExpr(
        "node", "time", "prefix", "explode(rest) AS next"
    ).selectExpr("node", "time", "array_append(prefix, next) AS key")
    return build_chain_links(
        triples.union(eligible.select("node", "time", "keywords")), MAX_STORY_GAP_MICROS
    )


def _filter_shared_extensions(itemsets: DataFrame) -> DataFrame:
    """Filter ``rest`` to keywords extending ``prefix`` in another list at most one day apart."""
    extensions = itemsets.selectExpr(
        "* EXCEPT (rest)", "explode(rest) AS next"
    ).selectExpr("*", "xxhash64(prefix, next) AS extension")
    shared, metrics = materialize_with_metrics(
        extensions.selectExpr(
            "extension", "list", "explode(sequence(day - 1, day + 1)) AS day"
        )
        .groupBy("extension", "day")
        .agg(*to_aliased_columns(varied="min(list) != max(list)"))
        .filter("varied"),
        rows="count(*)",
    )
    matched = broadcast_or_salted_lookup(
        extensions, shared, metrics["rows"], ["extension", "day"], "node"
    )
    by_itemset = matched.groupBy(*itemsets.drop("rest").columns)
    return by_itemset.agg(*to_aliased_columns(rest="sort_array(collect_list(next))"))


def rank_sources_by_influence(bronze: DataFrame) -> DataFrame:
    """Score sources by PageRank, with edges from each article's republishers to its first source."""
    article_sources = materialize(
        clean_headers(bronze)
        .groupBy("article_id", "source")
        .agg(*to_aliased_columns(arrival=f"min({DELIVERY_ORDER})"))
    )
    origins = article_sources.groupBy("article_id").agg(
        *to_aliased_columns(origin="min_by(source, arrival)", sources="count(*)")
    )
    edges = materialize(
        salted_lookup(
            article_sources, origins.filter("sources > 1"), ["article_id"], "source"
        )
        .filter("source != origin")
        .groupBy(*to_aliased_columns(sender="source", receiver="origin"))
        .agg(*to_aliased_columns(weight="count(*)"))
    )
    nodes = article_sources.selectExpr("source AS node").dropna().distinct()
    in_degrees = edges.groupBy(*to_aliased_columns(node="receiver")).agg(
        *to_aliased_columns(carried_by="count(*)")
    )
    return (
        page_rank(nodes, edges)
        .join(in_degrees, "node", "left")
        .selectExpr("node AS source", "score", "coalesce(carried_by, 0) AS carried_by")
    )

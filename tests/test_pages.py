import pytest

from newsloom import schemas
from newsloom.analytics import operations, pages
from newsloom.operators import search
from newsloom.queries.export import Export
from newsloom.sources.tables import create_local_df
from tests.support import START, at, enrichment, collect_tuples


@pytest.fixture
def silver(spark):
    texts = [("Café\\", "one\ntwo"), (None, "100% sure"), ("cafe", ""), ("one", "two")]
    articles = [
        {
            "article_id": f"a{n}",
            "title": title,
            "content_clean": content,
            "published": at(n),
        }
        for n, (title, content) in enumerate(texts)
    ]
    return create_local_df(spark, articles, schemas.SILVER)


@pytest.fixture
def enrichments(spark):
    importance_by_id = {"a0": 7, "a1": 6, "a2": 9, "orphan": 10}
    records = [
        enrichment(article_id, importance=score)
        for article_id, score in importance_by_id.items()
    ]
    return create_local_df(spark, records, schemas.ENRICHMENTS)


@pytest.mark.parametrize(
    ("term", "found"),
    [
        ("CAFÉ", ["a0"]),
        ("caf_", ["a2", "a0"]),
        ("one_two", ["a0"]),
        ("one%two", ["a0"]),
        ("\\", ["a0"]),
        ("%", ["a3", "a2", "a1", "a0"]),
        (".*", []),
        ("' OR true --", []),
        ("", []),
        (None, []),
    ],
)
def test_search_terms(silver, enrichments, term, found):
    page_df = pages.search_articles(silver, enrichments, term)
    assert collect_tuples(page_df, "pos", "article_id") == list(enumerate(found, 1))


def test_term_matches_are_identical_for_single_and_multiple_scans(spark, any_dir):
    export = Export(spark, any_dir)
    terms_df = (
        export.table("search_terms")
        .selectExpr("lower(term) AS term")
        .filter("term != ''")
    )
    single_scan_matches, multi_scan_matches = (
        collect_tuples(
            search.match_terms(
                export.silver(), terms_df.distinct(), ["article_id"], terms_per_scan
            )
        )
        for terms_per_scan in (1000, 7)
    )
    assert single_scan_matches and multi_scan_matches == single_scan_matches


def test_match_terms_handles_thousands_of_terms(spark, silver):
    terms_df = spark.range(2500).selectExpr("concat(id, '%sure') AS term")
    matches_df = search.match_terms(silver, terms_df, ["article_id"])
    assert collect_tuples(matches_df) == [
        (f"{number}%sure", "a1") for number in (0, 1, 10, 100)
    ]


def test_alerts_exclude_orphaned_enrichments_before_limit(silver, enrichments):
    assert collect_tuples(pages.alerts(silver, enrichments, limit=1), "article_id") == [
        ("a2",)
    ]
    assert pages.alerts(silver, enrichments, threshold=6).count() == 3
    with pytest.raises(ValueError, match="threshold"):
        pages.alerts(silver, enrichments, threshold=11)


@pytest.mark.parametrize(
    ("age_s", "health"), [(-60, "healthy"), (899, "healthy"), (900, "stale")]
)
def test_health_turns_stale_at_fifteen_minutes(
    spark, silver, enrichments, age_s, health
):
    runs_df = create_local_df(spark, [{"run_at": START}], schemas.RUNS)
    summary_df = operations.summary(runs_df, silver, enrichments, at(seconds=age_s))
    assert collect_tuples(summary_df) == [
        (START, pytest.approx(age_s / 60), health, 1, 0, 1)
    ]

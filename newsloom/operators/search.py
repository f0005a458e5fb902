"""Substring search over article titles and content.

Matching is case-insensitive but sensitive to accents and whitespace. ``%`` matches any sequence
of characters and ``_`` matches exactly one. All other characters are literal.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame

from newsloom.functions.expressions import once, struct, text_literal
from newsloom.functions.text import matches_wildcards
from newsloom.session import materialize

# Maximum number of terms matched in one shuffle-free article scan. More terms need more scans.
TERMS_PER_SCAN = 1000


def _scan(articles: DataFrame, terms: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Return a row per article and matching term. A substring prefilter avoids most pattern matching."""

    def build_match_predicate(text_col: str) -> str:
        wildcard_match = matches_wildcards(text_col, "asked.term")
        return (
            f"forall(asked.pieces, piece -> contains({text_col}, piece))"
            f" AND (size(asked.pieces) = 1 OR {wildcard_match})"
        )

    lowercase_terms = (f"lower({text_literal(term)})" for term in terms)
    term_structs = ", ".join(
        struct(term=term, pieces=f"split({term}, '[%_]')") for term in lowercase_terms
    )
    term_array = f"CAST(array({term_structs}) AS ARRAY<STRUCT<term: STRING, pieces: ARRAY<STRING>>>)"
    matches = f"filter({term_array}, asked -> {build_match_predicate('_text.title')} OR {build_match_predicate('_text.content')})"
    text_struct = once(struct(title="lower(title)", content="lower(content_clean)"))
    return articles.selectExpr(*keep, f"{text_struct} AS _text").selectExpr(
        f"explode({matches}.term) AS term", *keep
    )


def filter_by_term(
    articles: DataFrame, term: str | None, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns of articles matching ``term``. An empty term matches nothing."""
    return _scan(articles, [term] if term else [], keep).select(*keep)


def match_terms(
    articles: DataFrame,
    terms: DataFrame,
    keep: Sequence[str],
    terms_per_scan: int = TERMS_PER_SCAN,
) -> DataFrame:
    """Return one row per ``term`` and matching article, with the article's ``keep`` columns.

    ``terms`` must contain distinct, non-empty, lowercase terms.
    """
    term_iter = (row.term for row in terms.toLocalIterator())
    results = []
    batch = list(islice(term_iter, terms_per_scan))
    while next_batch := list(islice(term_iter, terms_per_scan)):
        results.append(materialize(_scan(articles, batch, keep)))
        batch = next_batch
    return reduce(DataFrame.union, results, _scan(articles, batch, keep))

"""Detect licences using the Dice coefficient of word bigrams.

A notice is much shorter than the page containing it, so each line and paragraph is compared as
well as the full text. Sets of ``n`` and ``m`` bigrams score at most ``2 min(n, m) / (n + m)``, so
passages are joined only to templates of similar size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.expressions import (
    to_aliased_columns,
    once,
    struct,
    text_literal,
    text_literals,
)
from newsloom.llm.corpus import with_document_key, unpack_rows
from newsloom.llm.license_templates import TEMPLATES

# Templates are broadcast, so their total length is capped. The full SPDX list fits in this limit.
MAX_TEMPLATE_CHARACTERS = 20_000_000

# Regex replacements for lower-cased text. They normalise wording that does not identify the
# licence, such as dated copyright statements and variants of "licensed under".
_NORMALIZATION_RULES = {
    r"(?m)(?:copyright|©)[ (c)©]{0,8}\d{4}.*?(?=all rights reserved|$)": "",
    r"(?:this \p{L}{1,20} is )?(?:licen[cs]ed|released|distributed|published|available) under": (
        "licensed under"
    ),
    "licence": "license",
}

# A line without letters or digits ends a paragraph, including inside code comments.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD_PATTERN = r"[a-z0-9\p{L}\p{N}]++"

_BIGRAMS_EXPR = """array_distinct(
    transform(slice(words, 2, size(words)), (word, n) -> xxhash64(words[n], word)))"""


def _normalize_text(text_expr: str) -> str:
    text_expr = f"lower({text_expr})"
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text_expr = f"regexp_replace({text_expr}, {text_literal(pattern)}, {text_literal(replacement)})"
    return text_expr


def _tokenize(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {text_literal(_WORD_PATTERN)}, 0)"


def _size_class(size_expr: str) -> str:
    return f"int(4 * log2({size_expr}))"


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Index each template's bigrams by every passage size class that could reach ``threshold``."""
    template_rows = [
        (name, text)
        for name, license_texts in templates.items()
        for text in (*license_texts, f"SPDX-License-Identifier: {name}")
    ]
    if not 0 < sum(len(text) for _, text in template_rows) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates must have from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    values_sql = ", ".join(f"({text_literals(template)})" for template in template_rows)
    max_size_ratio = (2 - threshold) / threshold + 1e-9
    return (
        spark.sql(f"VALUES {values_sql} AS templates(license, text)")
        .selectExpr("license", f"{once(_tokenize(_normalize_text('text')))} AS words")
        .filter("size(words) > 1")
        .selectExpr("license", f"{once(_BIGRAMS_EXPR)} AS known")
        .selectExpr(
            "*",
            f"ceil(size(known) / {max_size_ratio!r}D) AS smallest",
            f"floor(size(known) * {max_size_ratio!r}D) AS largest",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_size_class('smallest')}, {_size_class('largest')})) AS size_class",
        )
    )


def _extract_passages(texts_df: DataFrame) -> DataFrame:
    """Extract ``bigrams`` for each line, multi-line paragraph and multi-paragraph document."""
    paragraphs_expr = (
        f"split({_normalize_text('text')}, {text_literal(_PARAGRAPH_BREAK)})"
    )
    lines_expr = f"transform(split(paragraph, '\\n'), line -> {_tokenize('line')})"
    passages_expr = """concat(
        flatten(paragraphs),
        transform(filter(paragraphs, lines -> size(lines) > 1), lines -> flatten(lines)),
        IF(size(paragraphs) > 1, array(flatten(flatten(paragraphs))), array()))"""
    return (
        texts_df.selectExpr(
            "document",
            f"{once(f'transform({paragraphs_expr}, paragraph -> {lines_expr})')} AS paragraphs",
        )
        .selectExpr("document", f"posexplode({passages_expr}) AS (passage, words)")
        .filter("size(words) > 1")
        .selectExpr("document", "passage", f"{once(_BIGRAMS_EXPR)} AS bigrams")
        .selectExpr("*", f"{_size_class('size(bigrams)')} AS size_class")
    )


def scan_licenses(
    documents_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the detected ``licenses`` to each row, with the best match as ``license`` and ``dice``.

    ``templates`` maps each licence to its texts; its SPDX tag line is added automatically. A
    passage matches its most similar template if the Dice coefficient is at least ``threshold``.
    ``licenses`` holds one ``(license, dice)`` entry per licence, sorted by descending score and
    then by name. Unmatched texts, including null or empty ones, get an empty array and two nulls.
    Rows with null or duplicate ids are scored on their own text. Other columns pass through
    unless their names collide with an output column.
    """
    index_df = _build_template_index(documents_df.sparkSession, templates, threshold)
    keyed_df = with_document_key(documents_df)
    dice_expr = (
        "2D * size(array_intersect(bigrams, known)) / (size(bigrams) + size(known))"
    )
    matches_df = (
        _extract_passages(keyed_df.drop("row"))
        .join(F.broadcast(index_df), "size_class")
        .filter("size(bigrams) BETWEEN smallest AND largest")
        .selectExpr("document", "passage", "license", f"{once(dice_expr)} AS dice")
        .filter(f"dice >= {threshold!r}D")
    )
    ranked_expr = "sort_array(collect_list(struct(-dice AS distance, license)))"
    entry_expr = struct(license="found.license", dice="-found.distance")
    licenses_df = (
        matches_df.groupBy("document", "passage")
        .agg(
            *to_aliased_columns(
                license="min_by(license, struct(-dice, license))", dice="max(dice)"
            )
        )
        .groupBy("document", "license")
        .agg(*to_aliased_columns(dice="max(dice)"))
        .groupBy("document")
        .agg(
            *to_aliased_columns(
                licenses=f"transform({ranked_expr}, found -> {entry_expr})"
            )
        )
    )
    return unpack_rows(
        keyed_df.drop("text").join(licenses_df, "document", "left"),
        license="licenses[0].license",
        dice="licenses[0].dice",
        licenses="coalesce(licenses, array())",
    )

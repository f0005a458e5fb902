"""Detect and remove benchmark contamination in training documents by n-gram matching.

Words are runs of digits, ASCII letters and non-ASCII characters, compared ignoring ASCII case. An
n-gram is ``ngram_size`` consecutive words of a benchmark item, or the whole item if it is shorter.
Null texts and texts without words have no n-grams or matches. Items with a null id still match but
are omitted from ``item_ids``, and duplicate items count once. Documents are checked row by row, so
null ids and duplicate rows need no special handling. An empty benchmark produces no matches.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import (
    let,
    to_aliased_columns,
    once,
    struct,
    text_literal,
)
from newsloom.llm.corpus import ascii_lower, with_document_key, unpack_rows
from newsloom.llm.spans import (
    total_span_length,
    find_match_spans,
    merge_spans,
    replaced,
)
from newsloom.session import materialize, materialize_with_metrics

# List characters individually so Java's regex uses a lookup table. Ranges are several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Maximum bytes of n-grams per broadcast. Larger benchmarks require multiple scans.
BROADCAST_BYTES = 128 << 20

_WORDS_EXPR = f"array_remove(split(text, {text_literal(f'[{_SEPARATORS}]+')}), '')"

# lower() is faster than ASCII-only lowercasing, and words that match still get the same hash.
_WORD_HASHES_EXPR = once("transform(words, word -> hash(lower(word)))")

# Hash and text of the n-gram of ``width`` words beginning at ``start``.
_NGRAM_HASH_EXPR = "xxhash64(slice(hashes, start + 1, width))"
_NGRAM_TEXT_EXPR = ascii_lower("array_join(slice(words, start + 1, width), ' ')")


def _windows(texts: DataFrame, key: str, widths: str) -> DataFrame:
    """Explode each text into one row per n-gram ``start`` for each ``width`` in ``widths``."""
    return (
        texts.selectExpr(key, f"{once(_WORDS_EXPR)} AS words")
        .selectExpr("*", f"{_WORD_HASHES_EXPR} AS hashes")
        .selectExpr(
            "*", f"explode(filter({widths}, n -> n BETWEEN 1 AND size(words))) AS width"
        )
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS start")
    )


def _scan(
    texts: DataFrame, benchmark_ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each document's word ``spans`` that match ``benchmark_ngrams``, and their ``items``.

    Everything before the aggregation runs in one codegen loop, so the word arrays are not copied.
    """
    ngram_lookup = benchmark_ngrams.groupBy("digest", "phrase").agg(
        *to_aliased_columns(items="collect_set(item_id)")
    )
    document_ngrams = _windows(
        texts, "document", f"CAST(array({', '.join(map(str, widths))}) AS ARRAY<INT>)"
    )
    # Use only the hash as the join key. Comparing the phrase with = would make it a join key too,
    # so it would be built for every n-gram instead of only for hash matches.
    join_condition = f"{_NGRAM_HASH_EXPR} = digest AND array_contains(array(phrase), {_NGRAM_TEXT_EXPR})"
    return (
        document_ngrams.join(F.broadcast(ngram_lookup), F.expr(join_condition))
        .groupBy("document")
        .agg(
            *to_aliased_columns(
                spans="collect_set(struct(start, start + width AS stop))",
                items="array_distinct(flatten(collect_set(items)))",
            )
        )
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return ``(document, hit_spans, item_ids)`` for documents containing a benchmark n-gram."""
    item_ngrams = _windows(
        benchmark, "item_id", f"array(least(size(words), {ngram_size}))"
    )
    benchmark_ngrams, metrics = materialize_with_metrics(
        item_ngrams.select(
            "item_id",
            "width",
            *to_aliased_columns(digest=_NGRAM_HASH_EXPR, phrase=_NGRAM_TEXT_EXPR),
        ).distinct(),
        bytes="coalesce(sum(octet_length(concat_ws('', phrase, string(item_id))) + 96), 0)",
        widths="collect_set(width)",
    )
    num_shards = max(1, math.ceil(metrics["bytes"] / BROADCAST_BYTES))
    texts = with_document_key(documents).drop("row")
    shard_expr = f"pmod(xxhash64(phrase, item_id), {num_shards})"
    shards = (
        benchmark_ngrams.filter(f"{shard_expr} = {shard_id}")
        for shard_id in range(num_shards)
    )
    shard_matches = [
        materialize(_scan(texts, shard, sorted(metrics["widths"]))) for shard in shards
    ]
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("document")
        .agg(
            *to_aliased_columns(
                hit_spans=merge_spans("flatten(collect_list(spans))"),
                item_ids="sort_array(array_distinct(flatten(collect_list(items))))",
            )
        )
    )


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, **extra_exprs: str
) -> DataFrame:
    keyed_documents = with_document_key(documents).select(
        "document", "row", *to_aliased_columns(**extra_exprs)
    )
    return keyed_documents.join(
        _find_benchmark_matches(documents, benchmark, ngram_size), "document", "left"
    ).withColumns(
        {
            name: F.expr(f"coalesce({name}, array())")
            for name in ("hit_spans", "item_ids")
        }
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Measure each row's overlap with ``benchmark``, a table of ``(item_id, text)``.

    Adds ``n_words``, the ``hit_spans`` of word positions covered by matching n-grams, their total
    length ``n_hit``, and the sorted ``item_ids`` of the matching benchmark items.
    """
    word_count_expr = f"CAST(size({_WORDS_EXPR}) AS BIGINT)"
    return unpack_rows(
        _with_benchmark_matches(
            documents, benchmark, ngram_size, n_words=word_count_expr
        ),
        n_words="n_words",
        n_hit=total_span_length("hit_spans"),
        hit_spans="hit_spans",
        item_ids="item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows that contain any ``benchmark`` n-gram and return the rest unchanged."""
    contaminated = _find_benchmark_matches(documents, benchmark, ngram_size)
    return unpack_rows(
        with_document_key(documents).join(contaminated, "document", "left_anti")
    )


def redact_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    replacement: str = "[removed]",
) -> DataFrame:
    """Replace each contaminated span with ``replacement``, leaving clean rows unchanged.

    A replacement containing a word prevents the text on either side from forming a new match.
    """
    span_expr = struct(start="words[hit.start].start", stop="words[hit.stop - 1].stop")
    text_spans_expr = let(
        "words",
        find_match_spans("row.text", WORD_PATTERN),
        f"transform(hit_spans, hit -> {span_expr})",
    )
    spans_expr = f"IF(size(hit_spans) = 0, array(), {text_spans_expr})"
    redacted_expr = replaced("row.text", spans_expr, replacement)
    return unpack_rows(
        _with_benchmark_matches(documents, benchmark, ngram_size), text=redacted_expr
    )

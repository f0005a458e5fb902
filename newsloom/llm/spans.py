"""SQL expression builders for spans: arrays of zero-based, half-open ``(start, stop)`` intervals.

All expressions run in time linear in the text length, or ``n log n`` for ``n`` spans, so they are
safe on very long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.functions.expressions import let, struct, text_literal

SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def _prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Compute an inclusive prefix scan of a non-empty array, doubling the stride on each pass."""
    strides = f"transform(sequence(0, CAST(log2(size({values})) AS INT)), bit -> shiftleft(1, bit))"
    step = f"IF(place < stride, held, {combine('held', 'totals[place - stride]')})"
    scan_pass = f"(totals, stride) -> transform(totals, (held, place) -> {step})"
    return f"aggregate({strides}, {values}, {scan_pass})"


def find_match_spans(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches as ``(start, stop, value)``, in code points.

    The pattern must not match an empty string.
    """
    regex = text_literal(pattern)
    gaps = f"slice(split({text}, {regex}, -1), 1, size(found))"
    offset_deltas = (
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))"
    )
    stops = let("steps", offset_deltas, _prefix_scan("steps", "{} + {}".format))
    span = struct(start="stop - length(value)", stop="stop", value="value")
    match_spans = f"IF(size(found) = 0, array(), zip_with(found, {stops}, (value, stop) -> {span}))"
    return let("found", f"regexp_extract_all({text}, {regex}, 0)", match_spans)


def merge_spans(spans: str) -> str:
    """Merge overlapping and adjacent ``spans`` into sorted, disjoint spans."""
    ends = "transform(sorted, span -> span.stop)"
    running_max_end = let("ends", ends, _prefix_scan("ends", "greatest({}, {})".format))
    group_starts = "filter(sequence(0, size(sorted) - 1), i -> i = 0 OR sorted[i].start > reach[i - 1])"
    last_index = "coalesce(get(opens, n + 1), size(sorted)) - 1"
    span = struct(start="sorted[i].start", stop=f"reach[{last_index}]")
    merged = let(
        "reach",
        running_max_end,
        let("opens", group_starts, f"transform(opens, (i, n) -> {span})"),
    )
    return let(
        "sorted", f"sort_array({spans})", f"IF(size(sorted) = 0, array(), {merged})"
    )


def total_span_length(spans: str) -> str:
    """Sum the lengths of spans produced by :func:`merge_spans`."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"


def _slices_outside_spans(data: str, spans: str, unit_bytes: int) -> str:
    """Slice binary ``data`` around merged ``spans``, whose offsets are in units of ``unit_bytes``."""
    start = f"coalesce({unit_bytes} * get({spans}, part - 1).stop, 0)"
    stop = f"coalesce({unit_bytes} * get({spans}, part).start, length({data}))"
    part = f"substring({data}, {start} + 1, {stop} - {start})"
    return f"transform(sequence(0, size({spans})), part -> {part})"


def replaced(text: str, spans: str, replacement: str) -> str:
    """Substitute ``replacement`` in ``text`` for each code point span from :func:`merge_spans`."""
    # Use UTF-32 because slicing UTF-8 requires scanning from the start. Prepend a byte order mark
    # so the decoder does not strip one that belongs to the text.
    decode = "units -> decode(concat(X'0000FEFF', units), 'UTF-32')"
    parts = f"transform({_slices_outside_spans('wide', 'cuts', 4)}, {decode})"
    utf32_bytes = f"encode(make_valid_utf8({text}), 'UTF-32')"
    replaced_text = let(
        "wide", utf32_bytes, f"array_join({parts}, {text_literal(replacement)})"
    )
    return let("cuts", spans, f"IF(size(cuts) = 0, {text}, {replaced_text})")


def remove_byte_spans(texts: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove merged byte spans ``(document, spans)`` from ``(document, text)``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` and the bytes ``kept``.
    """
    parts = f"CAST({_slices_outside_spans('data', 'spans', 1)} AS ARRAY<STRING>)"
    joined_df = texts.join(removals, "document", "left").selectExpr(
        "document.doc_id",
        "CAST(text AS BINARY) AS data",
        "coalesce(spans, array()) AS spans",
    )
    return joined_df.selectExpr(
        "doc_id",
        "CAST(length(data) AS BIGINT) AS n_bytes",
        f"{total_span_length('spans')} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "spans",
        f"CAST(array_join({parts}, '') AS BINARY) AS kept",
    )

"""Credential detection using regex rules and Shannon entropy. Requires no shuffle."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, hexdigits

from pyspark.sql import DataFrame

from newsloom.functions.expressions import let, once, struct, text_literal
from newsloom.llm.corpus import with_document_key, unpack_rows
from newsloom.llm.spans import find_match_spans, merge_spans, replaced

# Sums of c * log2(c) use fixed-point arithmetic with this unit to avoid floating-point drift.
_FIXED_POINT_UNIT = 2**-32


@dataclass(frozen=True)
class SecretRule:
    """Flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` in which any ``window`` reaches ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# A random 20-character window has about 3.35 bits of entropy per character in hex, 4.05 in base64.
CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 3.0),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 3.8),
)

# High-entropy false positives: UUIDs, placeholders, alphabets, and names or paths made of
# whole words and numbers.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
    r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]?[0-9]++|[a-z])(?![A-Za-z0-9])|[/_-])*+$",
)


def max_window_entropy(candidate: str, alphabet: str, window: int) -> str:
    """Build SQL for the maximum Shannon entropy, in bits, of any ``window`` consecutive characters.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character
    counts ``c``. Sliding the window changes two counts, so only two terms need updating.
    """
    terms = [
        0,
        *(round(c * math.log2(c) / _FIXED_POINT_UNIT) for c in range(1, window + 1)),
    ]
    deltas = (
        f"array({', '.join(f'{after - before}L' for before, after in pairwise(terms))})"
    )
    incoming = "codes[i]"
    outgoing = f"coalesce(get(codes, i - {window}), -1)"
    increment = f"{deltas}[state.counts[{incoming}]]"
    decrement = f"IF(i < {window}, 0L, {deltas}[state.counts[{outgoing}] - 1])"
    updated_counts = (
        "transform(state.counts, (c, code) -> c + int(code = come) - int(code = gone))"
    )
    next_state = struct(
        counts=let("come", incoming, let("gone", outgoing, updated_counts)),
        total=f"IF({incoming} = {outgoing}, state.total, state.total + {increment} - {decrement})",
        lowest=f"IF(i < {window}, state.lowest, least(state.lowest, state.total))",
    )
    initial_state = struct(
        counts=f"array_repeat(0, {len(alphabet)})", total="0L", lowest=f"{terms[-1]}L"
    )
    entropy = f"log2({window}) - least(state.lowest, state.total) * {_FIXED_POINT_UNIT / window!r}D"
    codes = f"transform(split({candidate}, ''), c -> instr({text_literal(alphabet)}, c) - 1)"
    positions = "sequence(0, size(codes) - 1)"
    scan = f"aggregate({positions}, {initial_state}, (state, i) -> {next_state}, state -> {entropy})"
    return let("codes", codes, scan)


def _build_finding(rank: int, kind: str, entropy: str) -> str:
    return struct(
        start="hit.start",
        rank=str(rank),
        kind=text_literal(kind),
        stop="hit.stop",
        entropy=entropy,
    )


def _detect_by_rule(rank: int, rule: SecretRule) -> str:
    value = f"regexp_extract(hit.value, {text_literal(rule.pattern)}, {rule.group})"
    matches = f"filter({find_match_spans('text', rule.pattern)}, hit -> length({value}) >= {rule.min_length})"
    return f"transform({matches}, hit -> {_build_finding(rank, rule.kind, 'double(NULL)')})"


def _detect_by_entropy(
    rank: int, char_class: CharacterClass, allow_list: Sequence[str]
) -> str:
    runs = find_match_spans(
        "text", f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    is_allowed = " OR ".join(
        f"hit.value RLIKE {text_literal(pattern)}" for pattern in allow_list
    )
    candidates = f"filter({runs}, hit -> NOT ({is_allowed or 'false'}))"
    entropy = max_window_entropy("hit.value", char_class.alphabet, char_class.window)
    findings = f"transform({candidates}, hit -> {_build_finding(rank, char_class.kind, entropy)})"
    return f"filter({findings}, hit -> hit.entropy >= {char_class.min_bits})"


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    redact_with: str | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, stop, entropy)`` with offsets in code points.

    Findings are sorted by start, then by kind in the order given, and different kinds may overlap.
    ``allow_list`` patterns exempt candidates from the entropy check; they never suppress rule
    matches, whose entropy is null. A null or empty text has no secrets. Rows are scanned
    independently regardless of their ids. Other columns pass through, except one named ``secrets``.

    If ``redact_with`` is set, no column is added. That string replaces each merged span of secrets
    instead, and texts without secrets, including nulls, are unchanged.
    """
    findings = [_detect_by_rule(rank, rule) for rank, rule in enumerate(rules)]
    findings += [
        _detect_by_entropy(rank, char_class, allow_list)
        for rank, char_class in enumerate(classes, len(rules))
    ]
    secret = struct(
        kind="hit.kind", start="hit.start", stop="hit.stop", entropy="hit.entropy"
    )
    secrets = f"transform(sort_array(concat({', '.join(findings)})), hit -> {secret})"
    scanned_df = with_document_key(documents).selectExpr(
        "row", f"{once(secrets)} AS secrets"
    )
    if redact_with is None:
        return unpack_rows(scanned_df, secrets="secrets")
    spans = merge_spans(
        "transform(secrets, hit -> struct(hit.start AS start, hit.stop AS stop))"
    )
    return unpack_rows(scanned_df, text=replaced("row.text", spans, redact_with))

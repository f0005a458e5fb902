"""HTML entity decoding and sanitization, for which Spark has no built-in functions."""

import html
import re
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom import schemas

# Allowlists of formatting tags, attributes and link prefixes.
SAFE_TAGS = frozenset(
    "a abbr b blockquote br code dd div dl dt em figcaption figure h1 h2 h3 h4 h5 h6 hr i img li "
    "ol p pre q s small span strong sub sup table tbody td th thead tr u ul".split()
)
SAFE_ATTRIBUTES = frozenset({"alt", "title"})
LINK_ATTRIBUTES = frozenset({"href", "src"})
SAFE_LINK_PREFIXES = ("http://", "https://", "mailto:", "/", "#")
# Tags whose content is code rather than text.
CODE_TAGS = frozenset({"script", "style"})

# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _rewrite_if_contains(
    text: str, marker: str, rewrite: Callable[[str], str]
) -> Column:
    """Apply a Python function to values containing ``marker``. Other values stay in the JVM.

    If the function raises, the result is null so that one bad value cannot fail the batch.
    """

    def try_rewrite(value: str | None) -> str | None:
        try:
            return value and rewrite(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", value))
        except Exception:
            return None

    @F.arrow_udf(schemas.STRING)
    def rewrite_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_rewrite, batch.to_pylist()), pa.string())

    has_marker = f"contains({text}, '{marker}')"
    rewritten = rewrite_batch(
        F.expr(f"IF({has_marker}, make_valid_utf8({text}), NULL)")
    )
    return F.coalesce(rewritten, F.expr(f"IF({has_marker}, NULL, {text})"))


def decode_entities(text: str) -> Column:
    """Decode HTML entities in a single pass, following the HTML5 rules."""
    return _rewrite_if_contains(text, "&", html.unescape)


class _Sanitizer(HTMLParser):
    """Rebuilds a fragment from allowlisted markup, so nothing unrecognized reaches the output."""

    def __init__(self) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self._in_code = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._in_code = tag in CODE_TAGS
        if tag in SAFE_TAGS:
            safe_attrs = "".join(
                f' {name}="{html.escape(value)}"'
                for name, value in attrs
                if value and _is_safe(name, value)
            )
            self.pieces.append(f"<{tag}{safe_attrs}>")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self._in_code = False

    def handle_endtag(self, tag: str) -> None:
        self._in_code = False
        if tag in SAFE_TAGS:
            self.pieces.append(f"</{tag}>")

    def handle_data(self, data: str) -> None:
        if not self._in_code:
            self.pieces.append(html.escape(data, quote=False))


def _is_safe(attribute: str, value: str) -> bool:
    if attribute in LINK_ATTRIBUTES:
        return value.lower().startswith(SAFE_LINK_PREFIXES)
    return attribute in SAFE_ATTRIBUTES


def _sanitize_fragment(fragment: str) -> str:
    sanitizer = _Sanitizer()
    # Escape marked sections: HTML does not support them, and HTMLParser raises on unknown ones.
    sanitizer.feed(fragment.replace("<![", "&lt;!["))
    sanitizer.close()
    return "".join(sanitizer.pieces)


def sanitize_html(text: str) -> Column:
    """Keep formatting tags and safe links; drop scripts, styles, event handlers and other tags."""
    return _rewrite_if_contains(text, "<", _sanitize_fragment)

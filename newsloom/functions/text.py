"""Text cleaning, metrics and pattern matching."""

# Unicode category Zs.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
# Unicode property White_Space: the above, plus tabs and line breaks.
WHITE_SPACE = SPACE_SEPARATORS + "\t\n\v\f\r\u0085\u2028\u2029"

WORDS_PER_MINUTE = 200


def _trim(text: str, chars: str) -> str:
    escaped = "".join(f"\\u{ord(char):04x}" for char in chars)
    return f"btrim({text}, '{escaped}')"


def trim_spaces(text: str) -> str:
    """Trim leading and trailing Unicode space separators, preserving tabs and line breaks."""
    return _trim(text, SPACE_SEPARATORS)


def strip_white_space(text: str) -> str:
    """Trim all leading and trailing Unicode whitespace."""
    return _trim(text, WHITE_SPACE)


def strip_markup(html: str) -> str:
    """Replace each tag with a space and trim. Null becomes empty; inner spaces are preserved."""
    # Skip the text after the last ">": it has no tags, and the regex would scan from each "<" to the end.
    tail = f"substring_index({html}, '>', -1)"
    head = f"left({html}, length({html}) - length({tail}))"
    return trim_spaces(
        f"coalesce(regexp_replace({head}, '<[^>]*+>', ' ') || {tail}, '')"
    )


def word_count(text: str) -> str:
    """Count the tokens delimited by ASCII spaces, including empty tokens."""
    return f"(1L + octet_length({text}) - octet_length(replace({text}, ' ', '')))"


def reading_minutes(words: str) -> str:
    """Estimate reading time in minutes from a word count, rounded up with a minimum of one."""
    return f"greatest(1, CAST(ceil({words} / {WORDS_PER_MINUTE}) AS INT))"


def fingerprint(text: str) -> str:
    """Return a binary SHA-256 digest to use instead of the full text in equality comparisons."""
    return f"unhex(sha2({text}, 256))"


def normalize_keywords(keywords: str) -> str:
    """Trim, lowercase and deduplicate keywords, dropping empty ones."""
    cleaned = f"transform({keywords}, keyword -> lower({strip_white_space('keyword')}))"
    return f"array_distinct(filter({cleaned}, keyword -> keyword != ''))"


def words(text: str) -> str:
    """Tokenize text into sequences of Unicode letters and digits, preserving order."""
    return rf"regexp_extract_all({text}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"


def matches_wildcards(text: str, term: str) -> str:
    """Check whether ``text`` contains ``term``; ``%`` matches any string, ``_`` one character.

    Each ``%``-delimited segment is an atomic group that matches its first occurrence. This gives
    the same results as ``LIKE`` but avoids catastrophic backtracking when a term with many ``%``
    wildcards is matched against a long article.
    """
    escaped = rf"regexp_replace({term}, r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    segments = f"replace(replace({escaped}, '_', '.'), '%', ')(?>.*?')"
    return rf"regexp_like({text}, concat(r'(?s)\A(?>.*?', {segments}, ')'))"

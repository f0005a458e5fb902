"""Build model prompts and validate model replies."""

from newsloom.functions.expressions import (
    list_failed_checks,
    let,
    struct,
    text_literal,
    text_literals,
)
from newsloom.functions.strict_json import (
    field,
    field_type,
    is_single_json_object,
    parse_json_document,
)
from newsloom.settings import MAX_IMPORTANCE, MIN_IMPORTANCE

# Allowed values for a reply's category and sentiment.
CATEGORIES = (
    "world",
    "politics",
    "business",
    "tech",
    "science",
    "health",
    "sports",
    "entertainment",
    "other",
)
SENTIMENTS = ("positive", "neutral", "negative")
MAX_KEYWORDS = 8

# Error substrings that indicate an exhausted provider quota. An HTTP 429 alone does not.
QUOTA_MARKERS = ("quota", "resource_exhausted")

# Maximum length of article content in a prompt, in code points. This caps the cost per call.
PROMPT_CONTENT_LENGTH = 1500

_REPLY_PROPERTIES = {
    "summary": {"type": "string"},
    "importance": {
        "type": "integer",
        "minimum": MIN_IMPORTANCE,
        "maximum": MAX_IMPORTANCE,
    },
    "category": {"type": "string", "enum": CATEGORIES},
    "keywords": {
        "type": "array",
        "items": {"type": "string"},
        "minItems": 1,
        "maxItems": MAX_KEYWORDS,
    },
    "sentiment": {"type": "string", "enum": SENTIMENTS},
    "reason": {"type": "string"},
}

# JSON schema of a valid reply, for providers that support structured output.
REPLY_SCHEMA = {
    "type": "object",
    "properties": _REPLY_PROPERTIES,
    "required": list(_REPLY_PROPERTIES),
    "additionalProperties": False,
}

PROMPT_INSTRUCTION = (
    "Rate the news story that follows. Answer with one JSON object and nothing else, "
    "with these keys:\n"
    '"summary": what happened, in 2 to 3 sober sentences;\n'
    '"importance": a whole number from 1 to 10, where 8 and up is major news, '
    "5 to 7 is notable and anything lower is routine;\n"
    f'"category": one of {", ".join(CATEGORIES)};\n'
    '"keywords": a list of 3 to 6 lower-case keywords;\n'
    f'"sentiment": one of {", ".join(SENTIMENTS)};\n'
    '"reason": why you gave that importance, briefly.\n\n'
)


def article_block(source: str, title: str, content: str) -> str:
    """Build the article section of a prompt. The article ID is never included."""
    return (
        rf"concat('Source: ', coalesce({source}, 'unknown'), '\nTitle: ', coalesce({title}, ''), "
        rf"'\n\n', left({content}, {PROMPT_CONTENT_LENGTH}))"
    )


def prompt(block: str, instruction: str = PROMPT_INSTRUCTION) -> str:
    """Build a prompt by prepending the instruction to an article block."""
    return f"concat({text_literal(instruction)}, {block})"


def is_quota_error(error_text: str) -> str:
    """Check whether a provider's error message indicates an exhausted quota."""
    return f"(lower({error_text}) RLIKE '{'|'.join(QUOTA_MARKERS)}')"


def validate_reply(reply: str, error_text: str) -> str:
    """Validate a reply into a struct of ``outcome``, ``bad_fields``, ``result`` and ``error``.

    The outcome is ``quota`` or ``error`` if the call failed, ``invalid`` if the reply violates the
    schema, and ``ok`` otherwise. The typed result is populated only for ``ok``; for any other
    outcome, ``error`` holds the reason.
    """
    digits = rf"regexp_extract({field('doc', 'importance')}, r'\A\s*\+?(\d+)(?:\.0+)?\s*\z', 1)"
    result = struct(
        summary=field("doc", "summary"),
        importance=f"try_cast('0' || {digits} AS INT)",
        category=field("doc", "category"),
        keywords=field("doc", "keywords", "ARRAY<STRING>"),
        sentiment=field("doc", "sentiment"),
        reason=field("doc", "reason"),
    )
    invalid_fields = list_failed_checks(
        summary=f"{field_type('doc', 'summary')} = 'STRING'",
        reason=f"{field_type('doc', 'reason')} = 'STRING'",
        importance=f"given.importance BETWEEN {MIN_IMPORTANCE} AND {MAX_IMPORTANCE}",
        category=f"given.category IN ({text_literals(CATEGORIES)})",
        sentiment=f"given.sentiment IN ({text_literals(SENTIMENTS)})",
        keywords=f"{field_type('doc', 'keywords')} = 'ARRAY<STRING>' "
        f"AND size(given.keywords) <= {MAX_KEYWORDS} "
        "AND forall(given.keywords, keyword -> keyword IS NOT NULL)",
    )
    validation = struct(
        outcome="IF(bad = '', 'ok', 'invalid')",
        bad_fields="bad",
        result="IF(bad = '', given, NULL)",
        error="'invalid reply: ' || nullif(bad, '')",
    )
    errors = f"IF({is_single_json_object('doc', reply)}, {invalid_fields}, 'json')"
    reply_expr = let(
        "doc",
        parse_json_document(reply),
        let("given", result, let("bad", errors, validation)),
    )
    failure_expr = failed_call_result(
        f"IF({is_quota_error(error_text)}, 'quota', 'error')", error_text
    )
    return f"IF({error_text} IS NULL, {reply_expr}, {failure_expr})"


def failed_call_result(outcome: str, error: str) -> str:
    """Build the validation struct for a call that returned no reply."""
    return struct(outcome=outcome, bad_fields="NULL", result="NULL", error=error)

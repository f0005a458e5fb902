"""Strict JSON parsing for validation: complete documents only, with JSON types preserved.

``from_json`` coerces the number 5 to the string "5" and cannot distinguish null from missing, so
documents are parsed as variants. The variant parser ignores anything after the first value, so
the input is wrapped in an array with its own hash appended as a sentinel that it cannot forge.
The sentinel is the second element only if the input is exactly one complete value.
"""

from newsloom.functions.expressions import struct


def parse_json_document(text: str) -> str:
    """Parse JSON text into the ``[value, hash]`` variant expected by the functions below."""
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_single_json_object(document: str, text: str) -> str:
    """Check that the text a document was parsed from is exactly one standard JSON object."""
    return (
        f"(try_variant_get({document}, '$[1]', 'BIGINT') <=> xxhash64({text}) "
        f"AND try_variant_get({document}, '$[0]', 'STRUCT<>') IS NOT NULL)"
    )


def field(document: str, name: str, sql_type: str = "STRING") -> str:
    """Extract a top-level field as ``sql_type``; null if missing, JSON null or the cast fails."""
    return f"try_variant_get({document}, '$[0].{name}', '{sql_type}')"


def field_type(document: str, name: str) -> str:
    """Return a field's type, such as ``STRING``; ``VOID`` for JSON null, ``ABSENT`` if missing."""
    return f"coalesce(schema_of_variant({field(document, name, 'VARIANT')}), 'ABSENT')"


def decode_utf8_strict(binary: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def decode_utf8_lenient(binary: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return f"make_valid_utf8(CAST({binary} AS STRING))"


def to_json_object(**fields: str) -> str:
    """Serialize fields to a compact JSON object, preserving key order and null values."""
    return f"to_json({struct(**fields)}, map('ignoreNullFields', 'false'))"

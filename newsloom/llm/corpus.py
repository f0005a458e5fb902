"""Helpers for keying documents across shuffles and isolating input columns from internal ones."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import struct

TEXT = "coalesce(text, '')"

# Ids may be null or duplicated, so the key includes a hash of the text. Struct join keys compare
# null fields as equal.
DOCUMENT_KEY = struct(doc_id="CAST(doc_id AS BIGINT)", text_hash=f"xxhash64({TEXT})")
DOCUMENT_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return the ``document`` key, non-null ``text`` and all input columns as a ``row`` struct."""
    return documents.selectExpr(
        f"{DOCUMENT_KEY} AS document", f"{TEXT} AS text", "struct(*) AS row"
    )


def unpack_rows(df: DataFrame, /, **result_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_exprs``, replacing columns of the same name."""
    columns = {
        name.lower() if name.lower() in result_exprs else name: F.col("row").getField(
            name
        )
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: F.expr(expression) for name, expression in result_exprs.items()}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters in ``text_expr``."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"

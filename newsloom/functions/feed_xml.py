"""Parse entries from RSS and Atom documents.

Parsing runs in Python because ``from_xml`` does not support declared encodings or HTML entities,
and cannot recover anything from a truncated document.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from html.entities import html5
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from newsloom import schemas
from newsloom.functions.text import WHITE_SPACE
from newsloom.session import PYTHON_BATCH_BYTES

PARSED_FEED_SCHEMA = schemas.build_schema(
    problem=schemas.STRING, entries=ArrayType(schemas.ENTRY)
)

# Candidate child elements for each field of an RSS item or Atom entry, in priority order.
# "*:" matches any namespace prefix other than the entry's own.
FIELD_ELEMENTS = {
    "item": {
        "guid": ["guid"],
        "link": ["link"],
        "title": ["title"],
        "summary": ["description", "*:encoded"],
        "published": ["pubDate"],
        "updated": ["*:date"],
    },
    "entry": {
        "guid": ["id"],
        "link": ["link"],
        "title": ["title"],
        "summary": ["summary", "content"],
        "published": ["published"],
        "updated": ["updated"],
    },
}

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.:-]+)["']""")
_CDATA_OR_COMMENT = r"<!\[CDATA\[.*?(?:\]\]>|\Z)|<!--.*?(?:-->|\Z)"
_NON_XML_ENTITY = re.compile(r"&(?!(?:amp|lt|gt|quot|apos);)(\w+;)")
_ENTITY_IN_TEXT = re.compile(
    f"{_CDATA_OR_COMMENT}|{_NON_XML_ENTITY.pattern}", re.DOTALL
)
_UNESCAPED_MARKUP = re.compile(
    _CDATA_OR_COMMENT
    + r"|(&(?!(?:amp|lt|gt|quot|apos|#\d+|#x[\da-fA-F]+);)|<(?![/!?A-Za-z_]))",
    re.DOTALL,
)
_CONTROL_CHARACTER = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_ENTRY_START = re.compile(
    _CDATA_OR_COMMENT + r"|(<(?:\w+:)?(?:item|entry)[\s>])", re.DOTALL
)


def _decode(body: bytes, errors: str) -> str:
    """Decode a document, converting named HTML entities to XML-compatible numeric references."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    else:
        body = body.removeprefix(codecs.BOM_UTF8)
        encoding_match = _DECLARED_ENCODING.match(body)
        encoding = encoding_match[1].decode() if encoding_match else "utf-8"
    text = body.decode(encoding, errors)
    return (
        _ENTITY_IN_TEXT.sub(_to_numeric_references, text)
        if _NON_XML_ENTITY.search(text)
        else text
    )


def _to_numeric_references(match: re.Match) -> str:
    return "".join(f"&#{ord(char)};" for char in html5.get(match[1], "")) or match[0]


def _parse(
    text: str, builder: TreeBuilder, end_handler: Callable[[str], object]
) -> None:
    """Parse XML without resolving namespaces, since feeds bind prefixes to inconsistent URIs."""
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = end_handler
    parser.CharacterDataHandler = builder.data
    parser.Parse(text, True)


def _extract_entry_fields(entry: Element) -> dict[str, str | None]:
    prefix, _, entry_type = entry.tag.rpartition(":")
    children: dict[str, Element] = {}
    for child in entry:
        child_prefix, _, name = child.tag.rpartition(":")
        if (
            entry_type == "item"
            or name != "link"
            or child.get("rel", "alternate") == "alternate"
        ):
            children.setdefault(name if child_prefix == prefix else f"*:{name}", child)

    fields: dict[str, str | None] = {}
    for field, names in FIELD_ELEMENTS[entry_type].items():
        candidates = (
            "".join(children[name].itertext()) for name in names if name in children
        )
        fields[field] = next(candidates, None)
    if entry_type == "entry" and "link" in children:
        fields["link"] = children["link"].get("href")
    guid = children.get(FIELD_ELEMENTS[entry_type]["guid"][0])
    if (
        fields["link"] is None
        and guid is not None
        and guid.get("isPermaLink") != "false"
    ):
        fields["link"] = fields["guid"]
    return {field: text and text.strip(WHITE_SPACE) for field, text in fields.items()}


def _find_children(parent: Element, name: str) -> list[Element]:
    return [child for child in parent if child.tag.rpartition(":")[2] == name]


def _parse_entries_strict(body: bytes) -> list[Element]:
    builder = TreeBuilder()
    _parse(_decode(body, "strict"), builder, builder.end)
    root = builder.close()
    match root.tag.rpartition(":")[2]:
        case "rss":
            return [
                item
                for channel in _find_children(root, "channel")
                for item in _find_children(channel, "item")
            ]
        case "feed":
            return _find_children(root, "entry")
    raise ValueError(f"not a feed: the root element is {root.tag}")


def _parse_partial_entry(fragment: str) -> Element | None:
    """Parse a fragment's leading entry, keeping the children closed before any parse error.

    Return None for an incomplete entry with neither a GUID nor a link, because its article ID
    would collide with every other such entry from the same source.
    """
    builder, closed_elements = TreeBuilder(), set()
    root = builder.start("fragment", {})
    try:
        _parse(fragment, builder, lambda tag: closed_elements.add(builder.end(tag)))
    except expat.ExpatError:
        if not len(root):
            return None
    entry = root[0]
    entry[:] = [child for child in entry if child in closed_elements]
    fields = _extract_entry_fields(entry)
    return (
        entry if entry in closed_elements or fields["guid"] or fields["link"] else None
    )


def _parse_entries_lenient(body: bytes) -> list[Element]:
    """Remove or escape invalid XML characters, then parse entries separately to isolate errors."""
    try:
        text = _decode(body, "replace")
    except (LookupError, ValueError):
        text = _decode(_DECLARED_ENCODING.sub(b"<?xml", body, count=1), "replace")
    text = _CONTROL_CHARACTER.sub("", text)
    text = _UNESCAPED_MARKUP.sub(
        lambda match: f"&#{ord(match[1])};" if match[1] else match[0], text
    )
    offsets = [match.start() for match in _ENTRY_START.finditer(text) if match[1]]
    entries = (
        _parse_partial_entry(text[a:b])
        for a, b in zip(offsets, [*offsets[1:], None], strict=False)
    )
    return [entry for entry in entries if entry is not None]


def _document(body: bytes, salvage: bool) -> dict[str, Any]:
    try:
        parse_error, entries = None, _parse_entries_strict(body)
    except (expat.ExpatError, LookupError, ValueError) as error:
        parse_error, entries = str(error), (
            _parse_entries_lenient(body) if salvage else []
        )
    return {
        "problem": parse_error,
        "entries": [_extract_entry_fields(entry) for entry in entries],
    }


def parse_feed(body: str, salvage: bool = False) -> Column:
    """Parse a feed body into a struct of ``entries`` and ``problem`` (the parse error, if any).

    A malformed body yields no entries unless ``salvage`` enables best-effort recovery.
    """

    @F.arrow_udf(PARSED_FEED_SCHEMA)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Parsed documents are much larger than the raw bodies, so yield them in smaller batches.
        for batch in batches:
            documents, input_bytes = [], 0
            for row_number, value in enumerate(batch, start=1):
                raw_body = value.as_py() or b""
                documents.append(_document(raw_body, salvage))
                input_bytes += len(raw_body)
                if input_bytes >= PYTHON_BATCH_BYTES or row_number == len(batch):
                    yield pa.array(documents, to_arrow_type(PARSED_FEED_SCHEMA))
                    documents, input_bytes = [], 0

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and parse twice.
    return parse.asNondeterministic()(F.expr(body))

"""Pure-Python reference implementation of the producer, used to verify the Spark jobs."""

import hashlib
import html
import re
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from html.entities import html5
from urllib.parse import urlsplit
from xml.etree import ElementTree

from tests.support import read_exported_rows, run_sql


def parse_document(body):
    """Parse the entries of a well-formed feed, injecting a doctype so HTML entities resolve."""
    parser = ElementTree.XMLParser()
    parser.entity.update(
        {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    )
    try:
        with_doctype = re.sub(
            rb"<(rss|feed)\b", rb'<!DOCTYPE x SYSTEM "x">\g<0>', body or b"", count=1
        )
        root = ElementTree.fromstring(with_doctype, parser)
    except ElementTree.ParseError:
        return []
    rss = root.findall("channel/item") if root.tag == "rss" else []
    atom = root.findall("{*}entry") if root.tag.endswith("feed") else []
    return [
        _parse_entry(item, "guid description encoded pubDate date") for item in rss
    ] + [_parse_entry(entry, "id summary content published updated") for entry in atom]


def _parse_entry(element, tags):
    tags = [f"{{*}}{tag}" for tag in tags.split()]
    guid, summary, content, published, updated = map(element.findtext, tags)
    if element.tag == "item":
        link = element.findtext("link")
    else:
        links = [
            e for e in element.findall("{*}link") if e.get("rel") in (None, "alternate")
        ]
        link = links[0].get("href") if links else None
    if (
        link is None
        and guid is not None
        and element.find(tags[0]).get("isPermaLink") != "false"
    ):
        link = guid
    fields = {
        "guid": guid,
        "link": link,
        "title": element.findtext("{*}title"),
        "summary": content if summary is None else summary,
        "published": published,
        "updated": updated,
    }
    return {name: text and text.strip() for name, text in fields.items()}


def _parse_time(text):
    for parse in (parsedate_to_datetime, datetime.fromisoformat):
        try:
            parsed = parse((text or "").strip())
        except ValueError:
            continue
        return parsed.replace(microsecond=0, tzinfo=parsed.tzinfo or UTC).astimezone(
            UTC
        )
    return None


def to_message(entry, feed_url, fetched_at):
    source = re.sub(r"^(www\.)?(feeds\.)?", "", urlsplit(feed_url).netloc)
    published = _parse_time(entry["published"]) or _parse_time(entry["updated"])
    id_candidates = [
        entry["guid"],
        entry["link"],
        f"{source}|{entry['link']}|{published or ''}",
    ]
    return {
        "article_id": hashlib.sha256(
            next(filter(None, id_candidates)).encode()
        ).hexdigest(),
        "title": html.unescape(entry["title"] or "").strip(),
        "url": entry["link"] or "",
        "source": source,
        "published": published,
        "content": html.unescape(entry["summary"] or ""),
        "fetched_at": fetched_at,
    }


def entry_messages(data_dir):
    """Return an (entry, message) pair for each parsed entry, in fetch order."""
    entries = read_exported_rows(data_dir, "parsed_entries")
    entries.sort(key=lambda entry: (entry["fetched_at"], entry["entry_id"]))
    return [
        (entry, to_message(entry, entry["feed_url"], entry["fetched_at"]))
        for entry in entries
    ]


def published_messages(data_dir):
    """Return one message per combination of feed listing, successful poll and entry."""
    bodies = {
        row["response_id"]: row["body"]
        for row in read_exported_rows(data_dir, "feed_responses")
    }
    polls = run_sql(data_dir, "feed_fetch").to_pylist()
    return [
        {
            "producer_id": listing["producer_id"],
            "list_pos": listing["list_pos"],
            "entry_no": entry_no,
            **to_message(entry, poll["feed_url"], poll["polled_at"]),
        }
        for listing in run_sql(data_dir, "feed_sources").to_pylist()
        for poll in polls
        if poll["feed_url"] == listing["feed_url"] and poll["outcome"] == "fetched"
        for entry_no, entry in enumerate(parse_document(bodies[poll["response_id"]]))
    ]

"""Derive source names and article IDs for feed entries."""


def extract_source_name(feed_url: str) -> str:
    """Extract a feed URL's authority, stripping a leading ``www.`` and then a leading ``feeds.``.

    Case and port are preserved. A URL without a scheme yields an empty string. ``parse_url`` is
    not used because it rejects the spaces that feed paths sometimes contain.
    """
    authority_pattern = r"\A[A-Za-z][A-Za-z0-9+.-]*://(?:www\.)?(?:feeds\.)?([^/?#]*)"
    return f"regexp_extract({feed_url}, r'{authority_pattern}', 1)"


def identity_basis(guid: str, link: str) -> str:
    """Return which key the article ID is derived from: ``guid``, ``link`` or ``composite``."""
    return f"CASE WHEN {guid} != '' THEN 'guid' WHEN {link} != '' THEN 'link' ELSE 'composite' END"


def article_id(guid: str, link: str, source: str, published_text: str) -> str:
    """Return the SHA-256 of the GUID, falling back to the link and then to ``source|link|time``.

    The title is excluded because publishers edit it. The composite key format, including ``None``
    for a missing link, must stay stable: changing it would give stored articles new IDs.
    """
    published_time = f"coalesce({published_text} || '+00:00', '')"
    composite_key = (
        f"concat({source}, '|', coalesce({link}, 'None'), '|', {published_time})"
    )
    return (
        f"sha2(coalesce(nullif({guid}, ''), nullif({link}, ''), {composite_key}), 256)"
    )

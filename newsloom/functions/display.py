"""Display formatting for pages and notifications."""

from newsloom.functions.times import format_utc_timestamp

SHORT_ID_LENGTH = 12
UNKNOWN_TIME = "????-??-?? --:--"

# Green, white and red circles.
SENTIMENT_ICONS = {"positive": "🟢", "neutral": "⚪", "negative": "🔴"}


def short_id(article_id: str) -> str:
    """Truncate an article ID for display."""
    return f"left({article_id}, {SHORT_ID_LENGTH})"


def format_timestamp_minutes(timestamp: str) -> str:
    """Format a timestamp in UTC to the minute, using a same-width placeholder for null."""
    return f"coalesce(left({format_utc_timestamp(timestamp)}, {len(UNKNOWN_TIME)}), '{UNKNOWN_TIME}')"


def format_keywords(keywords: str) -> str:
    """Join keywords in order, separated by a comma and a space."""
    return f"array_join({keywords}, ', ')"


def format_markdown_link(title: str, url: str) -> str:
    """Build a ``[title](url)`` link. Nulls become empty strings and nothing is escaped."""
    return f"concat('[', coalesce({title}, ''), '](', coalesce({url}, ''), ')')"


def normalize_sentiment(sentiment: str) -> str:
    """Default a sentiment to ``neutral`` unless it is exactly ``positive`` or ``negative``."""
    return f"IF({sentiment} IN ('positive', 'negative'), {sentiment}, 'neutral')"


def sentiment_icon(sentiment: str) -> str:
    """Map a stored sentiment to its coloured circle icon."""
    icons = ", ".join(f"'{name}', '{icon}'" for name, icon in SENTIMENT_ICONS.items())
    return f"element_at(map({icons}), {normalize_sentiment(sentiment)})"

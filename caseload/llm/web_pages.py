"""Extract the host and visible text of a raw web page using only Spark SQL functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block-level elements, which start a new line.
_BLOCK_TAGS = (
    "p|br|li|ul|ol|div|nav|h[1-6]|article|section|header|footer|aside|main|title|body|"
    "table|tr|dl|dt|dd|hr|pre|blockquote|figure|form"
)
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_STRIP_MARKUP_PATTERN = (
    rf"(?is)<(?:{_HIDDEN_CONTENT_PATTERN}|(?!/?(?:{_BLOCK_TAGS})\b)[/!?a-z][^<>]*+>)"
)
_LINE_BREAK_PATTERN = r"(?i)<[/a-z][^<>]*+>(?:\s*+<[/a-z][^<>]*+>)*+"

# The most common HTML entities. The ampersand must come last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return an absolute URL's lowercase host without user info or port, or null if it has none."""
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.nullif(F.lower(F.regexp_extract(url, host_pattern, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts and styles, returning one line of text per block element."""
    text = F.regexp_replace(
        F.regexp_replace(html, _STRIP_MARKUP_PATTERN, ""), _LINE_BREAK_PATTERN, "\n"
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(text, F.lit("\n"))

"""Text extraction and cleaning as native Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block-level HTML tags that separate words when the markup is removed.
BLOCK_TAGS = ("p", "br", "div", "li", "ul", "ol", "tr", "td", "h1", "h2", "h3", "h4", "h5", "h6")

# Character references decoded in plain text, in decoding order; '&amp;' goes last
# so that an escaped reference such as '&amp;lt;' stays literal text.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))


def regex_group_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match of ``pattern``; NULL when there is none."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def first_match_or_null(text: Column, pattern: str) -> Column:
    """Whole first match of ``pattern`` in ``text``; NULL when there is none."""
    return regex_group_or_null(text, f"({pattern})", 1)


def html_to_text(html: Column) -> Column:
    """Plain text of an HTML fragment.

    Comments and script and style elements go with their content; block tags
    become a space and other tags vanish; the common character references are
    decoded; white space runs collapse to one space and the ends are trimmed.
    NULL stays NULL.
    """
    out = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    out = F.regexp_replace(out, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    out = F.regexp_replace(out, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    block = "|".join(BLOCK_TAGS)
    out = F.regexp_replace(out, rf"(?i)</?(?:{block})\b[^>]*>", " ")
    out = F.regexp_replace(out, r"</?[A-Za-z][^>]*>", "")
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    out = F.regexp_replace(out, r"\s+", " ")
    return F.trim(out)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Removes one leading, case-sensitive occurrence of ``prefix``."""
    return F.when(text.startswith(prefix), F.substring(text, len(prefix) + 1, 1 << 30)).otherwise(text)


def starts_with_any(text: Column, starts: Iterable[str]) -> Column:
    """Whether ``text`` begins with one of ``starts``, taken literally and in any case; NULL if it is NULL."""
    return reduce(Column.__or__, [F.lower(text).startswith(start.lower()) for start in starts], F.lit(False))


def contains_any(text: Column, parts: Iterable[str]) -> Column:
    """Whether ``text`` contains one of ``parts``, taken literally and in any case; NULL if it is NULL."""
    return reduce(Column.__or__, [F.lower(text).contains(part.lower()) for part in parts], F.lit(False))

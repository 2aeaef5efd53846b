"""Text cleaning: HTML tag stripping, white-space handling, name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import trim_whitespace


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html_tags(c: Column | str) -> Column:
    """Replace each ``<...>`` tag with one space.  Entities are not decoded."""
    return F.regexp_replace(_col(c), "<[^>]+>", " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of two or more white-space characters with one space.

    A single newline or tab is left as it is."""
    return F.regexp_replace(_col(c), r"\s{2,}", " ")


def clean_description(c: Column | str) -> Column:
    """HTML description to plain text: tags to spaces, white-space runs to one
    space, then leading and trailing spaces (U+0020 only) removed."""
    return F.trim(collapse_whitespace(strip_html_tags(c)))


def normalize_name(c: Column | str) -> Column:
    """Name key: trimmed of white space, inner runs of white space made one
    space, lower-cased.  Used for tools and employer names."""
    return F.lower(F.regexp_replace(trim_whitespace(c), r"\s+", " "))

"""Headed sections of HTML descriptions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.entities import html5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = r"(?=[\t\n\f\r />])"  # what may follow the name of a tag
_TAG = re.compile(r"<(?=[A-Za-z/!])(/?)([^\t\n\f\r />]*)[^>]*>")
# A script or style with its content, up to the end of the text if it is never closed; or any other tag.
_UNSEEN_OR_TAG = re.compile(rf"<(script|style){_END}[^>]*>.*?(?:</\1{_END}[^>]*>|\Z)|{_TAG.pattern}", re.I | re.S)
_REFERENCE = re.compile(r"&(?:#([0-9]+)|#[xX]([0-9A-Fa-f]+)|([A-Za-z0-9]+));")
# Unicode white space; Python's own str.split also splits at U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_HEADINGS = {f"h{n}" for n in range(1, 7)}


def _character(reference: re.Match[str]) -> str:
    """The text behind a character reference, by the rules of the HTML standard."""
    decimal, hexadecimal, name = reference.groups()
    if name:
        return html5.get(f"{name};", reference[0])
    digits = (decimal or hexadecimal).lstrip("0")
    code = int(digits or "0", 10 if decimal else 16) if len(digits) < 8 else 0
    if not code or code > 0x10FFFF or 0xD800 <= code < 0xE000:
        return "\ufffd"
    if 0x80 <= code < 0xA0:  # meant as Windows-1252, where that has a character
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code)


def _readable(part: str) -> str:
    return _SPACE.sub(" ", _REFERENCE.sub(_character, _TAG.sub(" ", part))).strip(" ")


def split_sections(description: str) -> list[tuple[int, str | None, str]]:
    """(section, heading, text) of one description; see :func:`description_sections`."""
    seen = _UNSEEN_OR_TAG.sub(lambda m: "" if m[1] else m[0], description)
    tags = [(t, t[2].lower()) for t in _TAG.finditer(seen) if t[2].lower() in _HEADINGS]
    closing: dict[str, re.Match[str]] = {}
    headings = []  # each opening tag with the next closing tag of its name, found from the end
    for tag, name in reversed(tags):
        if tag[1]:
            closing[name] = tag
        elif name in closing:
            headings.append((tag, closing[name]))
    out: list[tuple[str | None, str]] = []
    heading, start = None, 0
    for tag, end in reversed(headings):
        if tag.start() >= start:  # not within the heading before
            out.append((heading, _readable(seen[start:tag.start()])))
            heading, start = _readable(seen[tag.end():end.start()]), end.end()
    out.append((heading, _readable(seen[start:])))
    return [(n, title, text) for n, (title, text) in enumerate(out) if n or text]


def _sections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, *part) for i, text in zip(batch["id"], batch["html"]) for part in split_sections(text)]
        yield pd.DataFrame(rows, columns=["id", "section", "heading", "text"])


def description_sections(postings: DataFrame, column: str = "description_html") -> DataFrame:
    """(id, section, heading, text): each description, split at its headings h1 to h6.

    Text before the first heading is section 0 with no heading, left out if empty; a heading
    without text keeps its row.  Scripts and styles are left out, other tags become spaces, and
    character references are resolved once.  A ``<`` that begins no tag is text.  Missing
    descriptions give no rows.
    """
    texts = postings.where(F.col(column).isNotNull()).select("id", F.col(column).alias("html"))
    return texts.mapInPandas(_sections, "id string, section int, heading string, text string")

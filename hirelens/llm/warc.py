"""Derived WARC records of web page captures.

Every HTTP response gives a metadata record (title, language, links) and a
conversion record with its plain text.  Both refer to the response by its record id,
carry its target, date and HTTP headers, and name the digest of what they were made
from beside the digest of their own content.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "\r\n"
_SPACES = "\t\n\f\r\xa0"
#: Text of named references and of the numbers that do not stand for their own code
#: point: white space, and those that HTML reads as Windows-1252.  A map is searched
#: in order, so short names, which are the common ones, come first.
_REFERENCES = {name: " " if html5[name] in _SPACES else html5[name] for name in sorted(html5, key=lambda x: (len(x), x))}
_REFERENCES |= {f"#{ord(c)}": " " for c in _SPACES} | {
    f"#{n}": c for n in range(128, 160) if (c := bytes([n]).decode("cp1252", "ignore"))}
#: Names that also count without a semicolon, longest first.
_OPEN = "|".join(sorted((x for x in html5 if x[-1] != ";"), key=len, reverse=True))


def _uuid(*parts: Column) -> Column:
    """A record id that the same content gets on every run."""
    return F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def resolved(text: Column, attribute: bool = False) -> Column:
    """The text with its character references resolved, each once: named, decimal
    and hexadecimal ones.  Unknown names stay; impossible numbers give U+FFFD.  In an
    ``attribute``, a name without a semicolon stays before ``=``, a letter or a digit, as
    in ``?a=1&copy=2``."""
    known = F.str_to_map(F.lit("\1".join(f"{k}\2{v}" for k, v in _REFERENCES.items())), F.lit("\1"), F.lit("\2"))

    open_ = f"(?:{_OPEN})(?![=a-zA-Z0-9])" if attribute else _OPEN

    def named(piece: Column, pattern: str) -> Column:
        name = F.regexp_extract(piece, f"^&({pattern})", 1)
        return F.when(name != "", F.concat(F.try_element_at(known, name), F.substr(piece, F.length(name) + 2)))

    def numbered(piece: Column, pattern: str, base: int) -> Column:
        # Eight digits after leading zeros are more than any code point has.
        digits = F.regexp_extract(piece, f"^&#{pattern}", 1)
        code = F.coalesce(F.conv(F.left(F.ltrim(digits, F.lit("0")), F.lit(8)), base, 10).cast("long"), F.lit(0))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        # The first four bytes are a byte order mark, which decoding takes away.
        char = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32")
        char = F.coalesce(F.try_element_at(known, F.concat(F.lit("#"), code.cast("string"))), F.when(valid, char), F.lit("\ufffd"))
        return F.when(digits != "", F.concat(char, F.regexp_replace(piece, f"^&#{pattern};?", "")))

    def one(piece: Column) -> Column:
        return F.when(piece.startswith("&#"), F.coalesce(numbered(piece, "([0-9]+)", 10), numbered(piece, "[xX]([0-9a-fA-F]+)", 16), piece)).when(
            piece.startswith("&"), F.coalesce(named(piece, "[a-zA-Z][a-zA-Z0-9]*;"), named(piece, open_), piece)).otherwise(piece)

    return F.array_join(F.transform(F.split(text, "(?=&[#a-zA-Z])"), one), "")


def plain_text(html: Column) -> Column:
    """Visible text: scripts, styles, comments and tags go, block elements end
    a line, character references are resolved and white space is closed up."""
    text = F.regexp_replace(html, r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<head\b.*?</head\s*>", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|nav|header|footer|pre|blockquote)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[a-zA-Z/!?][^>]*>", "")
    return F.trim(F.regexp_replace(resolved(text), r" *\n[ \n]*", "\n"), F.lit(" \n"))


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of (record_id, target_uri, date, http_headers,
    payload) responses, all strings.  A column ``payload_digest`` may hold the digest that
    the response itself names; where it is missing or null, the SHA-256 is taken.

    Returns two rows for each response: record_type, record_id, refers_to,
    target_uri, date, source_headers, source_digest, content_type, content,
    content_digest and ``record``, the whole record as WARC/1.1 text.  A null payload
    counts as empty; headers whose value is null are left out of ``record``.  Responses
    that repeat give records that repeat, with equal ids.  An empty table gives no rows.
    """
    html = F.coalesce("payload", F.lit(""))
    title = F.trim(F.regexp_replace(F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title", 1), r"\s+", " "))
    language = F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z-]+)", 1)
    links = F.regexp_extract_all(html, F.lit(r"(?i)<a\b[^>]*?\bhref\s*=\s*[\"']([^\"'\r\n]*)"), F.lit(1))
    outlinks = F.array_join(F.transform(links, lambda x: F.concat(F.lit("outlink: "), x, F.lit(_END))), "")
    fields = F.concat(F.lit("title: "), resolved(title), F.lit(_END), F.lit("language: "), language, F.lit(_END), resolved(outlinks, attribute=True))
    own = F.coalesce("payload_digest", _digest(html)) if "payload_digest" in responses.columns else _digest(html)
    both = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), fields.alias("content")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 plain_text(html).alias("content")))
    out = (responses.select(F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("http_headers").alias("source_headers"),
                            own.alias("source_digest"), F.explode(both).alias("made"))
           .select("*", "made.*").drop("made")
           .withColumn("record_id", _uuid(F.col("record_type"), F.col("refers_to"), F.col("target_uri"), F.col("date"), F.col("source_digest")))
           .withColumn("content_digest", _digest(F.col("content"))))
    named = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
             "WARC-Date": "date", "WARC-Source-Digest": "source_digest", "WARC-Block-Digest": "content_digest", "Content-Type": "content_type"}
    head = F.concat_ws(_END, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), F.col(c)) for k, c in named.items()),
                       # Folded into one line each, as header values hold no line breaks.
                       F.transform(F.filter(F.split("source_headers", r"\r?\n"), lambda h: h != ""),
                                   lambda h: F.concat(F.lit("WARC-Source-Header: "), h)),
                       F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string")))
    return out.select("record_type", "record_id", "refers_to", "target_uri", "date", "source_headers", "source_digest", "content_type",
                      "content", "content_digest", F.concat(head, F.lit(_END * 2), F.col("content"), F.lit(_END * 2)).alias("record"))

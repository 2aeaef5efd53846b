"""Parsing of the raw text fields: publish dates, salaries, list text, run stamps.

Every parser is a plain Column expression, so it stays inside whole-stage
code generation.  Lenient parsers give NULL for malformed text; strict ones
fail the job on the first malformed value with a message naming it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_EDGE_WHITESPACE = r"^\s+|\s+$"

# A decimal number with optional sign, fraction and exponent: 52000, 52000.0,
# .5, 52.0e3, -1E-2.  Thousands separators and unit suffixes are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO 8601 date, alone or followed by T and a time with an optional zone:
# 2026-03-31, 2026-03-31T23:30:00.000Z, 2026-03-31T08:52:00+01:00.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Remove white space (not only spaces) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal or exponent number; NULL stays NULL."""
    return trim_whitespace(c).rlike(NUMBER_PATTERN)


def parse_salary(c: Column | str, strict: bool = False) -> Column:
    """Salary text (or a number) to double.

    The text is trimmed of white space and must be a decimal or exponent
    number; anything else is NULL, or an error when ``strict``.  No currency
    conversion or range check is applied.
    """
    c = _col(c)
    trimmed = trim_whitespace(c.cast("string"))
    value = trimmed.try_cast("double")
    ok = trimmed.rlike(NUMBER_PATTERN)
    if strict:
        return (F.when(c.isNull(), F.lit(None).cast("double"))
                .when(ok, value)
                .otherwise(F.raise_error(F.concat(
                    F.lit("malformed salary text: '"), c.cast("string"), F.lit("'")))
                    .cast("double")))
    return F.when(ok, value)


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text is an ISO date (that exists), optionally with a time."""
    c = _col(c)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()


def parse_posted_date(c: Column | str, strict: bool = False) -> Column:
    """The calendar date written at the start of an ISO publish date.

    The offset is ignored on purpose: ``2026-03-31T23:30:00-05:00`` is the 31st,
    whatever the session time zone.  Malformed text gives NULL, or an error
    when ``strict``.
    """
    c = _col(c)
    date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    ok = c.rlike(ISO_DATE_PATTERN) & date.isNotNull()
    if strict:
        return (F.when(c.isNull(), F.lit(None).cast("date"))
                .when(ok, date)
                .otherwise(F.raise_error(F.concat(
                    F.lit("malformed publish date text: '"), c, F.lit("'"))).cast("date")))
    return F.when(ok, date)


def list_text_to_array(c: Column | str) -> Column:
    """List-valued text to ``array<string>``.

    A JSON array gives its elements, a bare value a one-element array, and
    NULL stays NULL.
    """
    c = _col(c)
    parsed = F.from_json(c, "array<string>")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.array(c)))


def run_timestamp(c: Column | str) -> Column:
    """A UTC run stamp ``yyyyMMdd_HHmmss`` as a timestamp, independent of the
    session time zone."""
    return F.to_timestamp(F.concat(_col(c), F.lit("+0000")), RUN_STAMP_FORMAT + "Z")


def run_date(c: Column | str) -> Column:
    """The UTC calendar date of a run stamp."""
    return F.try_to_date(F.substring(_col(c), 1, 8), "yyyyMMdd")

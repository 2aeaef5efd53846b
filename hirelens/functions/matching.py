"""Whole-word skill matching as native Column expressions.

A term matches where it occurs literally in the lower-cased text with no
character ``a-z`` or ``0-9`` directly before or after it.  This is not ``\\b``:
underscores, accented letters and punctuation are boundaries, so ``my_sql``
gives ``sql`` and ``R&D`` gives ``r``, while ``PySpark`` does not give
``spark``.  Each term is tested on its own, so overlapping terms can both
match, and matches are reported once each, in taxonomy order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOOLS_SEPARATOR = " | "


def _regex_escape(term: str) -> str:
    # Escape ASCII punctuation; letters and digits (ASCII or not) stay literal.
    out = []
    for ch in term:
        if ord(ch) < 128 and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def term_pattern(term: str) -> str:
    """Java regex for one term with the a-z/0-9 boundary rule."""
    return "(?<![a-z0-9])" + _regex_escape(term) + "(?![a-z0-9])"


def tools_text(tools: Column | str) -> Column:
    """The matcher's input for a tools list: non-NULL elements joined with
    ``' | '`` and lower-cased; a NULL list gives ``''``.  The separator keeps a
    two-word term from matching across two list elements."""
    tools = F.col(tools) if isinstance(tools, str) else tools
    return F.lower(F.concat_ws(TOOLS_SEPARATOR, tools))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column
    function).

    Catalyst inlines a derived column into every expression that references
    it; an expression that uses its input many times (one test per taxonomy
    term) would re-run an expensive input (such as HTML cleaning of a long
    description) each time.  Binding it as the element of a one-element
    array makes the lambda variable the single evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def match_terms(text: Column, terms: Sequence[str],
                values: Sequence[Column] | None = None) -> Column:
    """Array of the terms found in ``text`` (already lower-cased), in the given
    order, each once.  ``values`` optionally gives the element to emit for each
    term (for example a struct of term and category).  NULL text gives an empty
    array, never NULL.

    Each term costs a cheap substring test first; the regex only runs when the
    substring is present.  The text is evaluated once per row.
    """
    if values is None:
        values = [F.lit(t) for t in terms]
    if not terms:
        return F.array_compact(F.array(F.lit(None).cast("string")))

    def found(t: Column) -> Column:
        items = [F.when(F.instr(t, term) > 0, F.when(t.rlike(term_pattern(term)), v))
                 for term, v in zip(terms, values)]
        return F.array_compact(F.array(*items))

    return bind(F.coalesce(text, F.lit("")), found)

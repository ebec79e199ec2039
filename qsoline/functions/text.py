"""Word splitting and term matching for log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split a line at every single space, keeping Java ``String.split(" ")`` rules.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped,
    so ``'a  b'`` gives ``a, '', b``, ``' a'`` gives ``'', a`` and ``'a  '`` gives
    ``a``.  A non-empty line of spaces has no tokens; an empty line has one empty
    token.  Only U+0020 splits: tabs stay inside tokens.  ``rtrim`` removes
    trailing spaces only, which is exactly the set of trailing empty tokens.
    """
    trimmed = F.rtrim(line)
    return (F.when((F.length(line) > 0) & (F.length(trimmed) == 0),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def contains_term(line: Column, term: str) -> Column:
    """Case-sensitive substring test: ``'errors'`` matches ``error``, ``'ERROR'`` does not."""
    return F.coalesce(line.contains(F.lit(term)), F.lit(False))


def matched_terms(line: Column, terms: list[str]) -> Column:
    """Array of ``struct(term_index, term)`` for each listed term the line contains.

    The list may repeat a term; each position is matched on its own.
    """
    candidates = F.array(*[F.struct(F.lit(i).alias("term_index"), F.lit(t).alias("term"))
                           for i, t in enumerate(terms)])
    return F.filter(candidates, lambda c: F.coalesce(line.contains(c["term"]), F.lit(False)))

"""Parsing one CSV line on its own, with no header and any number of fields.

Rules: fields are split at commas outside quotes.  A field that starts with a
double quote is quoted and ends at the next unescaped quote; inside it ``""``
and ``\\"`` each stand for one quote and commas are literal.  Text between the
closing quote and the next comma is appended.  Elsewhere quotes and
backslashes are literal.  Fields are not trimmed and an empty field is an
empty string.  A line is malformed when it is empty, only white space, or
leaves a quote open.

The grammar is a Java regular expression with possessive quantifiers.  They
make an escape win over a closing quote (``"a\\"`` stays open) and keep the
match linear, so fields of many kilobytes neither backtrack nor overflow the
regex stack: runs of ordinary characters are one possessive step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside quotes: runs of ordinary characters, a doubled quote, an escaped quote,
# or a lone backslash (tried in that order, never given back).
_QUOTED_BODY = r'(?:[^"\\]++|""|\\"|\\)*+'
_QUOTED_FIELD = rf'"{_QUOTED_BODY}"[^,]*+'
_PLAIN_FIELD = r'(?!")[^,]*+'
CSV_FIELD = rf"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
CSV_LINE_PATTERN = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+$"
# One field per match: a leading comma is added to the line, so each match is
# non-empty and an empty first field is not skipped.
_FIELD_MATCH = rf",({CSV_FIELD})"
_QUOTED_PARTS = rf'(?s)^"({_QUOTED_BODY})"(.*)$'
_BLANK_LINE = r"^\s*$"


def csv_line_is_well_formed(line: Column) -> Column:
    """True for a parseable, non-blank line; false for malformed or null lines.

    A line without any double quote cannot leave a quote open, so only lines
    with quotes are matched against the grammar.
    """
    quoted = line.contains('"')
    parses = F.when(quoted, line.rlike(CSV_LINE_PATTERN)).otherwise(F.lit(True))
    return F.coalesce(~line.rlike(_BLANK_LINE) & parses, F.lit(False))


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, _QUOTED_PARTS, 1)
    rest = F.regexp_extract(field, _QUOTED_PARTS, 2)
    unescaped = F.regexp_replace(body, r'""|\\"', '"')
    return F.when(field.startswith('"'), F.concat(unescaped, rest)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """All fields of a well-formed line, unquoted, as ``array<string>``.

    Only meaningful where :func:`csv_line_is_well_formed` is true.  Lines
    without quotes are simply split at every comma.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_MATCH), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ",", -1))

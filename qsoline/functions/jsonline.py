"""Lenient JSON Lines reading with a fixed all-string schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The person record: every field a string, nothing inferred.
PERSON_FIELDS = ("name", "age", "birth")
PERSON_SCHEMA = "name STRING, age STRING, birth STRING"


def json_objects(line: Column) -> Column:
    """The fields of a line that holds one JSON object, as an array of one map of strings; else empty.

    Blank lines, arrays, scalars such as ``null`` and truncated objects give
    none, and so does a line with anything but white space around the object or
    with single quotes around its strings.  The map holds repeated keys as often
    as the line does.  As an array it can be exploded, which parses a line only once.
    """
    # The line's hash follows the object.  It is read back only if the object ends with the line.
    mark = F.xxhash64(line)
    parsed = F.from_json(F.concat(F.lit('{"object":'), line, F.lit(',"mark":'), mark, F.lit("}")),
                         "object MAP<STRING, STRING>, mark BIGINT", {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda p: (p["mark"] == mark) & p["object"].isNotNull())
    return whole["object"]


# What comes before a bare number (strings are stepped over whole), and the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A value that may be a number which parsing rewrites: any but a plain integer.
_REWRITTEN_NUMBER = r":\s*+-?+(?:[0-9]++[.eE]|(?<=-)0)"


def person_struct(line: Column, fields: Column) -> Column:
    """``struct(name, age, birth)`` as strings, from a line and the fields that it holds.

    A JSON string gives its decoded text, a number its text as written (``1.50``
    stays ``1.50``), an object or array its JSON text; null or a missing key gives null.
    Keys match exactly: ``Name`` is not ``name``.  Of a repeated key the last value counts.
    """
    keys, values = F.reverse(F.map_keys(fields)), F.reverse(F.map_values(fields))
    # With its numbers in quotes, a line gives them back unchanged.
    quoted = F.from_json(F.regexp_replace(line, _BARE_NUMBER, '$1"$2"'), PERSON_SCHEMA)
    rewritten = line.rlike(_REWRITTEN_NUMBER)

    def text(field: str) -> Column:
        value = F.get(values, (F.array_position(keys, F.lit(field)) - 1).cast("int"))
        return F.when(rewritten & ~value.rlike(r"^[\[{]"), quoted[field]).otherwise(value)

    return F.struct(*[text(f).alias(f) for f in PERSON_FIELDS])


def stray_keys(keys: Column, known=PERSON_FIELDS) -> Column:
    """Distinct top-level keys outside ``known``, sorted ascending."""
    return F.sort_array(F.array_except(keys, F.array(*[F.lit(k) for k in known])))

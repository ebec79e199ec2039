"""Call-sign normalisation and prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a call-sign prefix, in byte order: digits before letters.
PREFIX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_LENGTH = 3
PREFIX_COUNT = len(PREFIX_ALPHABET) ** PREFIX_LENGTH


def normalized_callsign(callsign: Column) -> Column:
    """Call sign without leading and trailing spaces, upper-cased; null when empty."""
    norm = F.upper(F.trim(callsign))
    return F.when(F.length(norm) > 0, norm)


def callsign_prefix(callsign: Column) -> Column:
    """Upper-cased first three characters, or null unless they are three of 0-9A-Z.

    Short signs, signs starting with a space or symbol, and full-width letters
    therefore have no prefix.
    """
    head = F.upper(F.substring(callsign, 1, PREFIX_LENGTH))
    return F.when(head.rlike(f"^[0-9A-Z]{{{PREFIX_LENGTH}}}$"), head)


def prefix_index(prefix: Column) -> Column:
    """Position of a three-character prefix in byte order, 0 for ``000``."""
    return F.conv(prefix, 36, 10).cast("int")


def prefix_of_index(index: Column) -> Column:
    """Inverse of :func:`prefix_index`."""
    return F.lpad(F.upper(F.conv(index.cast("string"), 10, 36)), PREFIX_LENGTH, "0")

"""Structured log lines: ``<time>Z <LEVEL> <component>: <message>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A structured line: millisecond ISO time with a Z suffix, one space, an
# upper-case ASCII level, one space, a component without ':' or space, ': ',
# then the message (anything, possibly empty, trailing spaces kept).
LOG_LINE_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})Z ([A-Z]+) ([^: ]+): (.*)$"


def parse_log_line(line: Column) -> Column:
    """``struct(event_time, level, component, message)``; all null when unstructured.

    One regular-expression test decides whether the line is structured; the
    parts are then cut with plain string functions, since their positions
    follow from the pattern: the time is the first 23 characters, the level
    runs to the next space, the component to the next colon.  The time is
    read with its ``Z`` marker, so ``event_time`` is UTC whatever the session
    time zone.
    """
    structured = F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False))
    rest = F.substr(line, F.lit(26))
    level = F.substring_index(rest, " ", 1)
    after_level = F.substr(rest, F.length(level) + 2)
    component = F.substring_index(after_level, ":", 1)
    message = F.substr(after_level, F.length(component) + 3)
    event_time = F.concat(F.substr(line, F.lit(1), F.lit(23)), F.lit("Z")).try_cast("timestamp")
    return F.struct(*[F.when(structured, part).alias(name) for part, name in (
        (event_time, "event_time"), (level, "level"), (component, "component"),
        (message, "message"))])


# The message of a logged-contact event: "contact logged call=<sign> band=<band> mode=<mode>".
CONTACT_EVENT_PATTERN = r"^contact logged call=([^ ]+) band=([^ ]+) mode=([^ ]+)$"


def contact_event(message: Column) -> Column:
    """``struct(call, band, mode)`` of a logged-contact message; null for other messages."""
    hit = F.coalesce(message.rlike(CONTACT_EVENT_PATTERN), F.lit(False))
    return F.when(hit, F.struct(*[F.regexp_extract(message, CONTACT_EVENT_PATTERN, i).alias(n)
                                  for i, n in ((1, "call"), (2, "band"), (3, "mode"))]))

"""Parsing and formatting of the zoneless times carried by messages and files.

Accepted text forms, exactly, with no blanks or zone:

* ``yyyy-MM-dd HH:mm``     (producer messages, minute precision)
* ``yyyy-MM-dd HH:mm:ss``  (batch flight file)
* ``yyyy-MM-ddTHH:mm:ss``  (ISO 8601)

The shape is checked with a regular expression and the value with a
``try_cast`` to ``timestamp_ntz``, which rejects impossible calendar times
such as February 30 or hour 24. Anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLIGHT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})\z"
SECOND_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Text forms in use, as date_format patterns.
MINUTE_TEXT = "yyyy-MM-dd HH:mm"
SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"
ISO_TEXT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"
DISPLAY_DATE = "MMMM d, yyyy"


def _parse(text: Column, shape: str) -> Column:
    return F.when(text.rlike(shape), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def parse_flight_time(text: Column) -> Column:
    """Minute, second or ISO text to ``timestamp_ntz``; null when it does not parse."""
    return _parse(text, FLIGHT_TIME_SHAPE)


def parse_second_time(text: Column) -> Column:
    """Only ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``; null otherwise."""
    return _parse(text, SECOND_TIME_SHAPE)


def text_forms(ts: Column) -> dict[str, Column]:
    """The text forms of a timestamp, all null when it is null."""
    return {
        "minute_text": F.date_format(ts, MINUTE_TEXT),
        "second_text": F.date_format(ts, SECOND_TEXT),
        "iso_text": F.date_format(ts, ISO_TEXT),
        "date_text": F.date_format(ts, DATE_TEXT),
        "display_date": F.date_format(ts, DISPLAY_DATE),
    }


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)

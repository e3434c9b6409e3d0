"""Parse strings into typed values. Invalid input becomes null and never fails a job.

Each parser first validates the format with a regular expression. Spark's built-in parsers accept
more than the rules allow (``'4d'`` is a valid double) and signal failures with slow exceptions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.reuse import let
from riskframe.functions.text import WHITE_SPACE, normalize_whitespace

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDED_NUMBER = rf"^[{WHITE_SPACE}]*+({_NUMBER})[{WHITE_SPACE}]*+\z"

_YEAR = r"(?!0000)\d{4}"
_OFFSET_HOURS = r"[+-](?:[01]\d|2[0-3])"
_OFFSET_MINUTES = r"[0-5]\d"

# Regex for each token of a Spark datetime pattern.
_TIME_PART_PATTERNS = {
    "yyyy": _YEAR,
    "MMMM": "[a-z]{4,}",
    "MMM": "[a-z]{3}",
    "'T'": "T",
    "X": "Z",
    **dict.fromkeys("MdHms", r"\d\d?"),
}

_ISO_TIME = (
    rf"^({_YEAR}-\d\d-\d\d)"
    rf"(?:T(\d\d:\d\d:\d\d)(?:Z|({_OFFSET_HOURS}:{_OFFSET_MINUTES}))?)?\z"
)


def _parse_number(text: Column | str) -> Column:
    return F.regexp_extract(text, _PADDED_NUMBER, 1).try_cast("double")


def parse_severity(text: Column | str) -> Column:
    """Parse a severity, truncated to an integer in [1, 5]: ``'5.9'`` gives 5, ``'0.9'`` null."""
    number = _parse_number(text)
    in_range = (number >= rules.MIN_SEVERITY) & (number < rules.MAX_SEVERITY + 1)
    return F.when(in_range, number.cast("int"))


def parse_confidence(text: Column | str) -> Column:
    """Parse a confidence in [0, 1], normalizing negative zero to zero."""
    number = _parse_number(text)
    return F.when((number >= 0) & (number <= 1), F.abs(number))


def _parse_as_utc(text: Column, pattern: str) -> Column:
    regex = re.sub(
        "|".join(_TIME_PART_PATTERNS), lambda m: _TIME_PART_PATTERNS[m[0]], pattern
    )
    timestamp = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.when(text.rlike(rf"(?i)^{regex}\z"), timestamp)


def parse_published_at(text: Column | str, more_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp using the default formats, then ``more_formats``.

    The wall-clock time is interpreted as UTC: an offset is accepted but not applied, so an event
    keeps its publisher's local calendar date.
    """
    without_offset = F.regexp_replace(
        normalize_whitespace(text),
        rf"(:\d\d?){_OFFSET_HOURS}:?{_OFFSET_MINUTES}\z",
        "$1Z",
    )
    formats = (*rules.TIME_FORMATS, *more_formats)
    return let(
        without_offset,
        lambda x: F.coalesce(*(_parse_as_utc(x, fmt) for fmt in formats)),
    )


def parse_date_bound(text: Column) -> Column:
    """Parse an ISO 8601 search bound, applying any UTC offset. The time defaults to midnight."""

    def extract_group(group: int, default: str) -> Column:
        matched = F.regexp_extract(text, _ISO_TIME, group)
        return F.when(matched == "", default).otherwise(matched)

    local_time = F.concat_ws(
        " ",
        F.regexp_extract(text, _ISO_TIME, 1),
        extract_group(2, "00:00:00"),
        F.lit("Z"),
    )
    seconds = F.unix_seconds(
        F.try_to_timestamp(local_time, F.lit("yyyy-MM-dd HH:mm:ss X"))
    )
    offset_minutes = (
        extract_group(3, "00:00").cast("interval hour to minute").cast("long")
    )
    return F.when(
        text.rlike(_ISO_TIME), F.timestamp_seconds(seconds - 60 * offset_minutes)
    )

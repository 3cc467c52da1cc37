"""Date expressions whose results do not depend on the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.functions.text import build_padded_pattern

# Timestamp formats commonly used in invoice exports.
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

# Format fields: yyyy matches a four-digit year, a doubled letter matches two digits, and a single
# letter matches one or two. All other characters are literals.
_FORMAT_FIELD_PATTERN = re.compile("(yyyy|MM?|dd?|HH?|mm?|ss?)")
_DIGIT_PATTERNS = {1: r"(\d\d?)", 2: r"(\d\d)", 4: r"(?!0000)(\d{4})"}


def coerce_timestamp(
    text: Column | str, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
) -> Column:
    """Parse all of ``text`` with the first format that yields a valid ``timestamp_ntz``, else null.

    Omitted time fields default to 0. Spark's built-in parsers are avoided because they use the
    session time zone, which would shift timestamps that fall in a daylight saving gap.
    """
    return F.coalesce(*(_parse_timestamp(column(text), fmt) for fmt in formats))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_series(start: Column | str, end: Column | str, step: Column) -> Column:
    """Generate one row per step from ``start`` to ``end`` inclusive, or none if either is null."""
    return F.explode(F.sequence(start, end, step))


def _parse_timestamp(text: Column, fmt: str) -> Column:
    tokens = _FORMAT_FIELD_PATTERN.split(fmt)
    group_refs = {field[0]: f"${i}" for i, field in enumerate(tokens[1::2], start=1)}
    if len(group_refs) < len(tokens[1::2]) or not group_refs.keys() >= set("yMd"):
        raise ValueError(
            f"The layout {fmt!r} must name yyyy, month and day, and nothing twice"
        )
    regex_parts = (
        _DIGIT_PATTERNS[len(token)] if i % 2 else re.escape(token)
        for i, token in enumerate(tokens)
    )
    iso_replacement = "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", "0") | group_refs
    )
    # Other input matches the catch-all branch, leaving the groups empty so the cast returns null.
    pattern = build_padded_pattern("".join(regex_parts)) + "|(?s:.+)"
    return F.regexp_replace(text, pattern, iso_replacement).try_cast("timestamp_ntz")

"""String expressions that handle all Unicode whitespace consistently."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.names import column

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Possessive quantifiers prevent backtracking, keeping matching linear on long or malicious input.
_EMAIL_PATTERN = (
    rf"\A[^@{WHITESPACE_PATTERN}]++@(?=[^@{WHITESPACE_PATTERN}]++\z).[^.]*+\.."
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    text = column(text)
    # Fast path: most values start and end with visible ASCII, and checking is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def normalize_header(text: Column | str) -> Column:
    """Lowercase a header and remove all whitespace so that its variants compare equal."""
    return F.lower(F.regexp_replace(column(text), WHITESPACE_PATTERN, ""))


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z"


def strip_if_matches(text: Column | str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches ``pattern``, otherwise null."""
    return F.nullif(
        F.regexp_extract(column(text), build_padded_pattern(f"({pattern})"), 1),
        F.lit(""),
    )


def is_email(text: Column | str) -> Column:
    """Check for a local part, a single ``@`` and a dotted domain, with no whitespace."""
    return column(text).rlike(_EMAIL_PATTERN)


def map_values(value: Column, mapping: Mapping[object, object]) -> Column:
    """Map values using a small lookup dictionary. Unmapped values become null."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.try_element_at(lookup_map, value)

"""Strict string parsing expressions. Invalid input becomes null instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterable

from gustline.functions.sql import is_in

# Strings that represent null in the station metadata.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Unlike Spark's casts, these patterns reject padding, type suffixes, partial dates and year zero.
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^[+-]?\d{1,9}\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    r"\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    r"\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return f"btrim({text}, '{_WHITE_SPACE}')"


def strip_or_null(text: str, null_markers: Iterable[str] = NULL_MARKERS) -> str:
    """Return null if the text exactly matches one of ``null_markers``, else the stripped text."""
    return f"IF({is_in(text, null_markers)}, NULL, {strip_whitespace(text)})"


def is_finite(number: str) -> str:
    """Check that a number is finite. NaN fails too, because Spark orders it above infinity."""
    return f"(abs({number}) < double('inf'))"


def to_decimal(text: str) -> str:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    number = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite(number)}, {number}, NULL)"


def is_integer(text: str) -> str:
    """Check that the text is an optional sign followed by one to nine ASCII digits."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def to_integer(text: str) -> str:
    return f"IF({is_integer(text)}, try_cast({text} AS int), NULL)"


def to_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date, returning null if it is invalid."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return f"IF({text} RLIKE r'{_COMPACT_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"


def to_report_time(text: str) -> str:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp, returning null if it is invalid."""
    return (
        f"IF({text} RLIKE r'{_ISO_TIME_PATTERN}', try_cast({text} AS timestamp), NULL)"
    )

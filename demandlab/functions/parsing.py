"""Parsing of the string-typed landing columns.

Landing extracts carry every value as text.  These expressions turn the text
into typed values without ever failing a job: anything that does not have the
expected shape becomes null, independent of the session's ANSI setting and
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wall-clock shapes: date only, or date and time separated by a space or a 'T'.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# A plain decimal number (no exponent, no decimal comma), optionally padded with spaces.
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *\z"

# The not-a-number marker written by the extractor, optionally padded with spaces.
NAN_PATTERN = r"^ *NaN *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Zone-less timestamp from 'YYYY-MM-DD[( |T)HH:MM:SS]'.

    Date-only values give midnight.  Empty, blank, junk text and impossible
    calendar dates (Feb 30, month 00) give null.  The result is a
    ``timestamp_ntz`` so the session time zone never shifts it.
    """
    s = _col(c)
    return F.when(s.rlike(WALLCLOCK_PATTERN), s.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str) -> Column:
    """Double from a decimal string; 'NaN' gives NaN, anything else null.

    Decimal commas, empty strings, tabs and text such as 'inf' are rejected
    rather than guessed at.
    """
    s = _col(c)
    return (F.when(s.rlike(DECIMAL_PATTERN), F.trim(s).try_cast("double"))
            .when(s.rlike(NAN_PATTERN), F.lit(float("nan"))))


def wallclock_text_before(c: Column | str, day) -> Column:
    """True for raw text that may parse to a time before ``day`` (a ``datetime.date``).

    Every value ``parse_wallclock`` accepts starts with its ISO date, so it
    sorts below ``day``'s ISO text exactly when its date is earlier.  Values
    the filter keeps may still fail to parse; none it drops could parse to an
    earlier time.  Being a plain comparison on the stored column, Parquet
    evaluates it against row-group statistics and skips whole row groups.
    """
    return _col(c) < F.lit(day.isoformat())


def decimal_is_unparsable(c: Column | str) -> Column:
    """True for a non-blank value that ``parse_decimal`` rejects."""
    s = _col(c)
    return is_present(s) & parse_decimal(s).isNull()


def wallclock_is_unparsable(c: Column | str) -> Column:
    """True for a non-blank value that ``parse_wallclock`` rejects."""
    s = _col(c)
    return is_present(s) & parse_wallclock(s).isNull()


def is_present(c: Column | str) -> Column:
    """Non-null and not empty or white space only."""
    s = _col(c)
    return s.isNotNull() & ~s.rlike(r"^\s*$")


def normalize_status(c: Column | str) -> Column:
    """Order status with surrounding spaces removed, then upper-cased.

    Only the space character is trimmed; tabs and other white space stay.
    """
    return F.upper(F.trim(_col(c)))

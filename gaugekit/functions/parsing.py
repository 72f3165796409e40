"""Strict parsing of published text into instants and numbers.

Spark's own casts are lenient: they accept a bare year, ``2024-1-1`` and a
time alone (read as today). Published readings must instead follow ISO 8601
strictly, so each parser first checks the text against a pattern and only
then casts with ``try_cast``, which turns impossible dates into NULL even
when ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of published text: the characters
# Python's str.strip() removes (ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space and the Unicode space,
# line and paragraph separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# YYYY-MM-DD, optionally T or space and HH:MM[:SS[.fraction]], then
# optionally Z or an offset of the form +HH:MM / -HH:MM.
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)

# The form almost every published reading uses; it needs no rewriting.
ISO_CANONICAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# Optional sign, digits with an optional point (or a point and digits), and
# an optional exponent.
DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included.

    A character-set trim, not a regular expression, so it costs little per row.
    """
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_instant(c: Column) -> Column:
    """Parse ISO 8601 text into a TIMESTAMP; anything else becomes NULL.

    Text without an offset is read as UTC whatever the session time zone.
    The common ``YYYY-MM-DDTHH:MM:SSZ`` form is cast directly. Other text
    that passes the strict check is first brought into that form: a date
    alone gains midnight, ``HH:MM`` gains seconds, a space becomes ``T``
    and a missing zone becomes ``Z``.
    """
    s = strip_space(c.cast("string"))
    canonical = s.rlike(ISO_CANONICAL)
    dated = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00")
    timed = F.regexp_replace(
        dated, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?=$|Z|[+-])", "$1T$2:00"
    )
    zoned = F.regexp_replace(timed, r"(?<!Z)(?<![+-]\d\d:\d\d)$", "Z")
    return F.when(canonical, s.try_cast("timestamp")).when(
        s.rlike(ISO_INSTANT), zoned.try_cast("timestamp")
    )


def parse_decimal(c: Column, source_type: str = "string") -> Column:
    """Parse a published value into a finite DOUBLE; anything else is NULL.

    Text must be a plain decimal number, optionally signed and with an
    exponent; comma decimals, ``NaN``, words and empty text give NULL.
    Numeric input keeps its value unless it is NaN or infinite. Sentinels
    such as -9999 are numbers and are kept.
    """
    if source_type in ("double", "float", "int", "bigint", "smallint", "tinyint") or source_type.startswith("decimal"):
        d = c.cast("double")
    else:
        s = strip_space(c)
        d = F.when(s.rlike(DECIMAL), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as DOUBLE, fractions kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_mark(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day_secs = secs - F.floor(secs / 86400) * 86400
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.floor(day_secs / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor((day_secs % 3600) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((day_secs % 60).cast("string"), 2, "0"),
        F.lit("Z"),
    )

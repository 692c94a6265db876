"""Validation and parsing of ISO-8601 date text.

Valid date text is ``YYYY-MM-DD``, optionally followed by ``T`` or one space
and ``HH:MM:SS`` with an optional fraction, optionally followed by ``Z`` or an
offset ``+HH:MM`` / ``-HH:MM``, and it must name a real calendar date and time.
The parsed value is the wall-clock time as written: an offset is ignored, not
applied, so ``...T10:00:00+03:00`` becomes ``10:00:00``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; \z anchors at the very end (``$`` would accept a final newline).
DATE_TEXT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _int_at(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def date_text_parts(c: Column) -> dict:
    """Return ``valid``, ``ts``, ``year`` and ``month`` expressions for date text ``c``.

    ``ts`` is a TIMESTAMP_NTZ (NULL unless valid); ``year`` and ``month`` are the
    written year and month as INT (NULL unless valid).  One regular expression
    checks the shape; the fields then sit at fixed positions, so they are
    plain substrings.
    """
    shaped = c.rlike(DATE_TEXT_PATTERN)
    has_time = F.substring(c, 11, 1).isin("T", " ")
    y, mo, d = _int_at(c, 1, 4), _int_at(c, 6, 2), _int_at(c, 9, 2)
    hh = F.when(has_time, _int_at(c, 12, 2)).otherwise(F.lit(0))
    mi = F.when(has_time, _int_at(c, 15, 2)).otherwise(F.lit(0))
    ss = F.when(has_time, _int_at(c, 18, 2)).otherwise(F.lit(0))
    # Microsecond precision: keep at most six fraction digits.
    digits = F.when(has_time & (F.substring(c, 20, 1) == "."), F.regexp_extract(c, r"\.([0-9]+)", 1))
    frac = F.coalesce(F.rpad(F.substring(digits, 1, 6), 6, "0").try_cast("int"), F.lit(0))
    secs = ss.cast("decimal(16,6)") + frac.cast("decimal(16,6)") / F.lit(1000000)
    # make_timestamp treats second 60 as a roll-over; real times stop at 59.
    ts = F.try_make_timestamp_ntz(y, mo, d, hh, mi, secs)
    valid = F.coalesce(shaped & (ss < 60) & ts.isNotNull(), F.lit(False))
    return {
        "valid": valid,
        "ts": F.when(valid, ts),
        "year": F.when(valid, y),
        "month": F.when(valid, mo),
    }


def is_valid_date_text(c: Column) -> Column:
    """True when ``c`` is valid date text, False otherwise (also for NULL)."""
    return date_text_parts(c)["valid"]


def parse_date_text(c: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ named by date text ``c``; NULL unless valid."""
    return date_text_parts(c)["ts"]

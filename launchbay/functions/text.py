"""Text helpers: missing-value markers, outcome labels and white space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchbay.config import SENTINEL


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def trim_trailing_spaces(c: Column) -> Column:
    """Remove trailing space characters (only U+0020), as a VARCHAR column does on store."""
    return F.regexp_replace(c, r" +$", "")


def fill_missing(c: Column, sentinel: str = SENTINEL) -> Column:
    """Replace NULL with the sentinel text; empty strings stay empty."""
    return F.coalesce(c, F.lit(sentinel))


def bool_label(c: Column, sentinel: str = SENTINEL) -> Column:
    """Nullable boolean as the text ``true``, ``false`` or the sentinel."""
    return F.coalesce(c.cast("string"), F.lit(sentinel))


def restore_null(c: Column, sentinel: str = SENTINEL) -> Column:
    """Turn a cell equal to the sentinel back into NULL."""
    return F.nullif(c, F.lit(sentinel))


def label_to_bool(c: Column) -> Column:
    """Exactly ``true`` gives true, exactly ``false`` gives false, anything else NULL.

    Spark's own cast would also accept ``TRUE``, ``yes`` and ``1``, which the
    published CSV never means as outcomes.
    """
    return F.when(c == F.lit("true"), F.lit(True)).when(c == F.lit("false"), F.lit(False))

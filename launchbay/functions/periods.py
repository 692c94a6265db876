"""The text key the lookup bot matches launch dates against."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_key(year: Column, month: Column) -> Column:
    """``YYYY-`` for a whole year, ``YYYY-MM`` for a month.

    The month is left-padded with zeros to at least two characters and never
    truncated (``lpad`` alone would cut ``012`` to ``01``).  NULL year gives NULL.
    """
    m = month.cast("string")
    padded = F.lpad(m, F.greatest(F.length(m), F.lit(2)), "0")
    return F.when(
        year.isNotNull(),
        F.concat(year.cast("string"), F.lit("-"), F.coalesce(padded, F.lit(""))),
    )

"""Report period arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter month abbreviations in calendar order; each maps to the month before it.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_end_shift(d: Column, months: Column) -> Column:
    """Last day of the month lying ``months`` months from the month of ``d`` (may be 0 or negative)."""
    return F.last_day(F.add_months(d, months))


def previous_month_label(month_name: Column) -> Column:
    """Abbreviation of the month before the one named by the first three characters (case-sensitive).

    ``January`` and ``Jan`` give ``Dec``; anything whose first three characters are not an
    abbreviation (``march``, `` Feb``, ``JUNE``, NULL) gives NULL.
    """
    pairs = []
    for i, name in enumerate(MONTHS):
        pairs += [F.lit(name), F.lit(MONTHS[i - 1])]
    return F.try_element_at(F.create_map(*pairs), F.substring(month_name, 1, 3))

"""Format numbers for display. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.text import remove_substrings


def _format_fixed_point(value: Column, scale: int) -> Column:
    # Round to six decimals first so floating-point error in sums does not hide rounding ties.
    rounded = F.round(value.cast("double"), 6)
    digits = F.format_number(F.bround(F.abs(rounded), scale), scale)
    return F.concat(F.when(rounded < 0, "-").otherwise(""), digits)


def dollars(value: Column) -> Column:
    """Format as ``$1,234`` or ``$-1,234``, rounding half to even."""
    return F.concat(F.lit("$"), _format_fixed_point(value, 0))


def percent(share: Column) -> Column:
    """Format a fraction as a whole percentage, e.g. 0.031 as ``3%``."""
    return F.concat(
        remove_substrings(_format_fixed_point(share * 100.0, 0), ","), F.lit("%")
    )


def ratio(value: Column) -> Column:
    """Format with two decimal places, e.g. ``1.25``."""
    return remove_substrings(_format_fixed_point(value, 2), ",")


def minutes_and_seconds(whole_seconds: Column) -> Column:
    """Format a duration given in seconds, e.g. 125 as ``2m 5s``."""
    minutes = F.call_function("div", whole_seconds, F.lit(60))
    return F.concat(minutes, F.lit("m "), whole_seconds % 60, F.lit("s"))


FORMATS = {"dollars": dollars, "percent": percent, "ratio": ratio}

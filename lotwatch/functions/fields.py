"""Parse raw text from cards and detail pages into typed values. Malformed text yields null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.text import remove_substrings, strip, parse_integer

SHIPPING_DOLLARS_PER_MILE = 0.75


def asking_price(text: Column) -> Column:
    """Parse whole dollars from text like ``$30,100``. Return null if there is no ``$``."""
    return F.when(
        text.contains("$"), parse_integer(strip(remove_substrings(text, "$", ",")))
    )


def sticker_price(text: Column) -> Column:
    """Parse whole dollars from ``MSRP $31,600``. The field can also hold notes like price drops."""
    return F.when(
        text.contains("MSRP"),
        parse_integer(strip(remove_substrings(text, "MSRP", "$", ","))),
    )


def distance_miles(location: Column) -> Column:
    """Parse whole miles from ``Town, QA (1,204 mi.)`` or ``44 mi. away``."""
    miles_text = F.substring_index(F.substring_index(location, "(", -1), "mi.", 1)
    return parse_integer(remove_substrings(strip(miles_text), ","), signed=False)


def shipping_cost(distance: Column, rate: float = SHIPPING_DOLLARS_PER_MILE) -> Column:
    """Compute the shipping cost, rounded to cents. Return null if the distance is zero or null."""
    return F.when(distance != 0, F.bround(distance * float(rate), 2))


def odometer_miles(text: Column) -> Column:
    """Parse whole miles from ``1,204 mi.``."""
    return parse_integer(remove_substrings(text, " mi.", ","), signed=False)


def listing_date(obs_date: Column, days_on_market: Column) -> Column:
    """Compute the posting date; null if the age is 0 (unknown) or the date is out of range."""
    in_date_range = days_on_market.between(
        F.datediff(obs_date, F.lit(date.max.isoformat())),
        F.datediff(obs_date, F.lit(date.min.isoformat())),
    )
    return F.when(
        in_date_range & (days_on_market != 0),
        F.date_sub(obs_date, days_on_market.try_cast("int")),
    )

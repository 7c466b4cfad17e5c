"""Repair listings exported from a legacy tracker that swapped title and price.

The tracker inserted new vehicles with the two columns swapped. On later observations it set the
price column to null, losing the title. It also never populated ``first_seen``. Its price history
is valid and search cards still contain the titles, so most of the data can be recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.grouping import aggregate_by_keys
from lotwatch.operators.history import LATEST_PRICE_EXPR
from lotwatch.operators.quality import SEEN_DATE_FILL_EXPRS, LOGGED_DATE_RANGE_AGGS
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.scaling.joins import lookup_join
from lotwatch.sources.tables import LISTINGS, STRING, Table

# The export's price column is a string, since it may hold a title.
LEGACY_LISTINGS = Table("legacy_listings", dict(LISTINGS.types, price=STRING))

# Up to 18 digits always fit in a 64-bit integer.
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def fix_swapped_columns(legacy_listings: DataFrame) -> DataFrame:
    """Restore title and price to the correct columns and types, flagging rows as ``swapped``.

    A row is swapped if its title is an integer or its price is a non-integer string. A price that
    is still not an integer afterwards becomes null.
    """
    title, price = F.col("title"), F.col("price")
    is_swapped = F.coalesce(
        title.rlike(_INTEGER_PATTERN) | ~price.rlike(_INTEGER_PATTERN), F.lit(False)
    )
    price_text = F.when(is_swapped, title).otherwise(price)
    return LEGACY_LISTINGS.conform(legacy_listings).withColumns(
        {
            "title": F.when(is_swapped, price).otherwise(title),
            "price": F.regexp_extract(price_text, _INTEGER_PATTERN, 0).try_cast(
                "bigint"
            ),
            "swapped": is_swapped,
        }
    )


def recover_titles(listings: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the earliest ``card_title`` for each VIN with a null title, matched by listing ID."""
    untitled = listings.filter("title IS NULL").select("vin", "listing_id").dropna()
    titled_cards = prefilter_by_keys(
        cards.filter("title <> ''"), untitled, ["listing_id"]
    )
    first_titles = aggregate_by_keys(
        titled_cards,
        ["listing_id"],
        card_title="min(struct(obs_date, seq, title)).title",
    )
    return lookup_join(untitled, first_titles, ["listing_id"], "inner").select(
        "vin", "card_title"
    )


def repair_listings(
    legacy_listings: DataFrame, price_history: DataFrame, cards: DataFrame
) -> DataFrame:
    """Convert the legacy export to valid listings with a ``swapped`` flag.

    Swapped rows hold their first day's price, so the latest logged price replaces it and also
    fills null prices. Missing titles are backfilled from cards, and dates from the price history.
    """
    listings = fix_swapped_columns(legacy_listings)
    history_summary = aggregate_by_keys(
        price_history, ["vin"], newest=LATEST_PRICE_EXPR, **LOGGED_DATE_RANGE_AGGS
    )
    repair_exprs = {
        "title": "coalesce(title, card_title)",
        "price": "if(swapped, coalesce(newest.price, price), coalesce(price, newest.price))",
        **SEEN_DATE_FILL_EXPRS,
    }
    return (
        listings.join(history_summary, "vin", "left")
        .join(recover_titles(listings, cards), "vin", "left")
        .selectExpr(
            *(f"{repair_exprs.get(c, c)} AS {c}" for c in LISTINGS.columns), "swapped"
        )
    )

"""Verify whether vehicles missing from a crawl are still for sale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.pages import parse_required_details
from lotwatch.scaling.joins import salted_join
from lotwatch.sources.tables import LISTINGS

# A price of 0 on a page is treated as missing.
_IS_LISTED_WITH_PRICE = "outcome = 'listed' AND price <> 0"

_VERIFICATION_UPDATE_EXPRS = {
    "price": "if(priced IS NULL OR priced.obs_date < last_seen, price, priced.price)",
    "last_seen": "greatest(last_seen, listed_on)",
    "status": "if(withdrawn IS NULL, status, 'inactive')",
}


def find_stale_listings(listings: DataFrame, day: date) -> DataFrame:
    """Return the vin and url of active listings last seen before ``day``."""
    return listings.filter(f"status = 'active' AND last_seen < DATE '{day}'").select(
        "vin", "url"
    )


def classify_verification_outcomes(
    stale: DataFrame, details: DataFrame, day: date
) -> DataFrame:
    """Classify stale listings as listed, unlisted or fetch_failed from ``day``'s detail pages.

    ``details`` must have one row per url and day. The result has the verification feed's columns,
    with ``seq`` taken from the page, plus ``url``.
    """
    pages = details.filter(f"obs_date = DATE '{day}'").select(
        "url", "seq", "unlisted", "price"
    )
    return salted_join(stale, pages, ["url"], "left", ["vin"]).selectExpr(
        "seq",
        "vin",
        "url",
        f"DATE '{day}' AS obs_date",
        """CASE WHEN unlisted IS NULL THEN 'fetch_failed'
                WHEN unlisted THEN 'unlisted'
                ELSE 'listed' END AS outcome""",
        "if(unlisted, NULL, price) AS price",
    )


def check_stale_listings(
    listings: DataFrame, detail_pages: DataFrame, day: date
) -> DataFrame:
    """Return the verification outcomes of stale listings, parsing only their detail pages."""
    stale = find_stale_listings(listings, day)
    details = parse_required_details(
        detail_pages.filter(f"obs_date = DATE '{day}'"), stale.select("url")
    )
    return classify_verification_outcomes(stale, details, day)


def verified_prices(outcomes: DataFrame) -> DataFrame:
    """Convert verification outcomes that found a price into price history rows."""
    return outcomes.filter(_IS_LISTED_WITH_PRICE).selectExpr(
        "seq AS id", "vin", "obs_date AS date", "price"
    )


def verdicts(verifications: DataFrame) -> DataFrame:
    """Return the latest unlisted check, latest listed date and latest price for each vin."""
    check_verdicts = verifications.filter(
        "outcome IN ('listed', 'unlisted')"
    ).selectExpr(
        "vin",
        "if(outcome = 'unlisted', struct(obs_date, seq), NULL) AS withdrawn",
        "if(outcome = 'listed', obs_date, NULL) AS listed_on",
        f"if({_IS_LISTED_WITH_PRICE}, struct(obs_date, seq, price), NULL) AS priced",
    )
    return combine_verdicts(check_verdicts)


def combine_verdicts(parts: DataFrame) -> DataFrame:
    """Merge partial verdicts from multiple batches into one row per vin."""
    max_exprs = (
        F.max(name).alias(name) for name in ("withdrawn", "listed_on", "priced")
    )
    return parts.groupBy("vin").agg(*max_exprs)


def _verified(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        *(
            f"{_VERIFICATION_UPDATE_EXPRS.get(name, name)} AS {name}"
            for name in LISTINGS.types
        )
    )


def apply_verifications(listings: DataFrame, verifications: DataFrame) -> DataFrame:
    """Return all listings with the verification outcomes applied.

    An unlisted outcome makes a listing permanently inactive. A listed outcome advances
    ``last_seen`` and updates the price, unless the stored price is more recent.
    """
    return _verified(listings.join(verdicts(verifications), "vin", "left"))


def apply_verdicts(
    listings: DataFrame, vin_verdicts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like ``apply_verifications`` for precomputed ``verdicts``; defaults to matched rows only."""
    return _verified(listings.join(vin_verdicts, "vin", how))

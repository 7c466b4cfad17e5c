"""DuckDB reference SQL for the ``extraction`` queries that do not require HTML parsing."""

from lotwatch.queries.defaults import CRAWL_DAY
from lotwatch.queries.inputs_sql import strip_sql


def _parse_integer_sql(expr: str, sign: str = "[+-]?") -> str:
    return f"try_cast(regexp_extract({expr}, '^{sign}[0-9]+$') AS BIGINT)"


def _parse_dollars_sql(expr: str) -> str:
    return _parse_integer_sql(strip_sql(f"translate({expr}, '$,', '')"))


_PRICE = (
    f"CASE WHEN contains(price_text, '$') THEN {_parse_dollars_sql('price_text')} END"
)
_MSRP_AMOUNT_TEXT = "replace(msrp_text, 'MSRP', '')"
_DISTANCE_TEXT = strip_sql("string_split(string_split(location, '(')[-1], 'mi.')[1]")
_DISTANCE = _parse_integer_sql(f"replace({_DISTANCE_TEXT}, ',', '')", sign="")

KNOWN_ADS = "SELECT listing_id, max(vin) AS vin FROM listings GROUP BY listing_id"

CARD_PRICES = f"""
    SELECT DISTINCT seq, listing_id, {_PRICE} AS price,
        CASE WHEN contains(msrp_text, 'MSRP') THEN {_parse_dollars_sql(_MSRP_AMOUNT_TEXT)} END AS msrp
    FROM cards"""

DISTANCE_AND_SHIPPING = f"""
    SELECT DISTINCT seq, listing_id, {_DISTANCE} AS distance,
        nullif(distance, 0) * 0.75::DOUBLE AS shipping_cost
    FROM cards"""

DEDUPE_LOCAL_FIRST = """
    SELECT DISTINCT ON (listing_id, obs_date) * FROM cards
    ORDER BY listing_id, obs_date, search_scope = 'local' DESC, seq"""

RESOLVE_KNOWN_CARDS = f"""
    SELECT DISTINCT seq, listing_id, vin, obs_date, search_scope, {_PRICE} AS price
    FROM cards JOIN ({KNOWN_ADS}) USING (listing_id)"""

UNKNOWN_CARDS = "SELECT DISTINCT * FROM cards ANTI JOIN listings USING (listing_id)"

STALE_LISTINGS = f"""
    SELECT vin, url FROM listings WHERE last_seen < DATE '{CRAWL_DAY}' AND status = 'active'"""

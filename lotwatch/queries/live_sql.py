"""DuckDB reference SQL for the expected final output of the ``live`` streaming queries."""

from lotwatch.queries.crawl_sql import AGENT_LATEST_OUTCOME, JOB_PROGRESS
from lotwatch.queries.extraction_sql import KNOWN_ADS
from lotwatch.queries.inputs_sql import (
    CLEANED,
    EXTENDED_HISTORY,
    IS_DEAL,
    classify_sql,
    price_drops_sql,
    peer_discounts_sql,
)
from lotwatch.queries.upkeep_sql import (
    APPLY_VERIFICATIONS,
    SAVE_VERIFIED_PRICES,
    UPSERT_LISTINGS,
)

STREAM_UPSERT = f"""
    SELECT merged.*, coalesce(days, 0) AS history_days, last_logged_price
    FROM ({UPSERT_LISTINGS}) merged LEFT JOIN (
        SELECT vin, count(*) AS days, arg_max(price, date) AS last_logged_price
        FROM ({EXTENDED_HISTORY}) GROUP BY vin
    ) USING (vin)"""

STREAM_VERIFICATIONS = APPLY_VERIFICATIONS

STREAM_MARKET_STORE = f"""
    WITH saved AS ({UPSERT_LISTINGS}), observed AS ({EXTENDED_HISTORY})
    FROM (
        WITH listings AS (FROM saved), price_history AS (SELECT *, 0 AS id FROM observed)
        SELECT verified.*, coalesce(days, 0) AS history_days, last_logged_price,
            coalesce(added_days, 0) AS verified_days
        FROM ({APPLY_VERIFICATIONS}) verified LEFT JOIN (
            SELECT vin, count(*) AS days, arg_max(price, date) AS last_logged_price,
                count(*) FILTER (added) AS added_days
            FROM ({SAVE_VERIFIED_PRICES}) GROUP BY vin
        ) USING (vin)
    )"""

STREAM_ROUTE_CARDS = f"""
    SELECT DISTINCT seq, listing_id, obs_date, if(vin IS NULL, 'new', 'known') AS route, vin
    FROM cards LEFT JOIN ({KNOWN_ADS}) USING (listing_id)"""

STREAM_SEEN_LISTINGS = "SELECT DISTINCT listing_id, obs_date FROM cards"

STREAM_PRICE_DROPS = price_drops_sql(EXTENDED_HISTORY)

STREAM_DEAL_ALERTS = f"""
    WITH cleaned AS ({CLEANED}), offers AS (
        SELECT vin, obs_date, seq, year, model, trim, o.price, implied_msrp - o.price AS discount
        FROM observations o JOIN cleaned USING (vin)
        UNION ALL
        SELECT vin, obs_date, seq, year, model, trim, price, coalesce(msrp, avg_msrp) - price
        FROM ({classify_sql("observations")})
        LEFT JOIN (SELECT DISTINCT year, model, trim, avg_msrp FROM cleaned)
            USING (year, model, trim)
        WHERE vin NOT IN (SELECT vin FROM listings)
    )
    SELECT DISTINCT ON (vin) offers.*, avg_discount
    FROM offers JOIN ({peer_discounts_sql("FROM cleaned")}) USING (year, model, trim)
    WHERE vin <> '' AND {IS_DEAL} ORDER BY vin, obs_date, seq"""

STREAM_JOB_COUNTS = """
    SELECT job_type, count(*) FILTER (kind = 'start') AS created,
        count(*) FILTER (kind = 'complete') AS completed, created - completed AS remaining
    FROM job_events GROUP BY job_type"""

STREAM_JOB_PROGRESS = JOB_PROGRESS

STREAM_AGENT_OUTCOMES = AGENT_LATEST_OUTCOME

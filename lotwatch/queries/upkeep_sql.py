"""DuckDB SQL equivalents of the ``upkeep`` queries that do not require HTML parsing."""

from lotwatch.queries.defaults import REFINED_RULES
from lotwatch.queries.inputs_sql import (
    CLASSIFIED,
    CLEANED,
    EXTENDED_HISTORY,
    clean_listings_sql,
)
from lotwatch.queries.market_sql import FACET_VALUES, REPORTS
from lotwatch.sources.tables import LISTINGS, PRICE_HISTORY

OPEN_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table.name}"""
    for table in (LISTINGS, PRICE_HISTORY)
    for column in table.columns
)

VALID_OBSERVATIONS = (
    "SELECT DISTINCT * FROM observations WHERE vin IS NOT NULL AND vin <> ''"
)

UPSERT_LISTINGS = f"""
    WITH firsts AS (
        SELECT DISTINCT ON (vin) * FROM ({VALID_OBSERVATIONS}) ORDER BY vin, obs_date, seq
    ), lasts AS (
        SELECT DISTINCT ON (vin) * FROM ({VALID_OBSERVATIONS}) ORDER BY vin, obs_date DESC, seq DESC
    )
    SELECT * FROM listings ANTI JOIN firsts USING (vin)
    UNION ALL
    SELECT l.* REPLACE (
        CASE WHEN z.obs_date < l.last_seen THEN l.price ELSE z.price END AS price,
        CASE WHEN a.obs_date < l.first_seen THEN a.obs_date ELSE l.first_seen END AS first_seen,
        CASE WHEN z.obs_date < l.last_seen THEN l.last_seen ELSE z.obs_date END AS last_seen
    )
    FROM listings l JOIN firsts a USING (vin) JOIN lasts z USING (vin)
    UNION ALL
    SELECT a.* EXCLUDE (seq, obs_date) REPLACE (z.price AS price), a.obs_date, z.obs_date, 'active'
    FROM firsts a JOIN lasts z USING (vin) WHERE vin NOT IN (SELECT vin FROM listings)"""

LISTING_CHANGE_FEED = f"""
    SELECT merged.vin,
        CASE WHEN old.vin IS NULL THEN 'inserted'
            WHEN merged.price IS NOT DISTINCT FROM old.price THEN 'seen_again'
            WHEN merged.price IS NULL THEN 'price_cleared'
            WHEN old.price IS NULL THEN 'price_set'
            WHEN merged.price < old.price THEN 'price_down'
            ELSE 'price_up'
        END AS change_type,
        old.price AS old_price, merged.price AS new_price,
        old.last_seen AS old_last_seen, merged.last_seen AS new_last_seen
    FROM (FROM ({UPSERT_LISTINGS}) EXCEPT FROM listings) merged
    LEFT JOIN listings old ON merged.vin = old.vin"""

APPEND_PRICE_HISTORY = EXTENDED_HISTORY

APPLY_VERIFICATIONS = """
    WITH listed AS (SELECT * FROM verifications WHERE outcome = 'listed'), priced AS (
        SELECT DISTINCT ON (vin) * FROM listed WHERE price <> 0
        ORDER BY vin, obs_date DESC, seq DESC
    )
    SELECT l.* REPLACE (
        CASE WHEN p.obs_date >= coalesce(l.last_seen, p.obs_date) THEN p.price ELSE l.price END
            AS price,
        greatest(l.last_seen, (SELECT max(obs_date) FROM listed WHERE listed.vin = l.vin))
            AS last_seen,
        CASE WHEN l.vin IN (SELECT vin FROM verifications WHERE outcome = 'unlisted')
            THEN 'inactive' ELSE l.status END AS status
    )
    FROM listings l LEFT JOIN priced p ON l.vin = p.vin"""

SAVE_VERIFIED_PRICES = """
    SELECT DISTINCT ON (vin, date) vin, date, price, added FROM (
        SELECT vin, date, price, false AS added, id FROM price_history
        UNION ALL
        SELECT vin, obs_date, price, true, seq FROM verifications
        WHERE outcome = 'listed' AND price <> 0 AND vin IN (SELECT vin FROM listings)
    ) ORDER BY vin, date, added, id"""

FOLLOW_RELISTED_ADS = f"""
    WITH saved AS ({UPSERT_LISTINGS}), lasts AS (
        SELECT DISTINCT ON (vin) * FROM ({VALID_OBSERVATIONS}) ORDER BY vin, obs_date DESC, seq DESC
    ), new_ads AS (
        SELECT DISTINCT ON (vin) o.*
        FROM observations o JOIN lasts USING (vin, listing_id) JOIN saved USING (vin)
        WHERE lasts.obs_date >= saved.last_seen AND o.listing_id <> '' AND o.url IS NOT NULL
            AND o.listing_id IS DISTINCT FROM saved.listing_id
        ORDER BY vin, o.obs_date DESC, o.seq DESC
    )
    SELECT *, false AS moved, false AS reactivated FROM saved ANTI JOIN new_ads USING (vin)
    UNION ALL
    SELECT s.* REPLACE (
        n.listing_id AS listing_id, n.url AS url, n.image_url AS image_url, n.dealer AS dealer,
        n.location AS location, n.distance AS distance, n.shipping_cost AS shipping_cost,
        n.search_scope AS search_scope, 'active' AS status
    ), true, s.status <> 'active'
    FROM saved s JOIN new_ads n USING (vin)"""

APPLY_TITLE_RULES = f"""
    WITH selected AS ({clean_listings_sql(REFINED_RULES)})
    SELECT vin, s.year, s.make, s.model, s.trim, s.implied_msrp, s.discount, alert_type,
        [s.year, s.make, s.model, s.trim] IS DISTINCT FROM [d.year, d.make, d.model, d.trim]
            AS relabelled
    FROM selected s JOIN ({CLASSIFIED}) d USING (vin)
    LEFT JOIN ({REPORTS["deal_alerts"]}) USING (vin)"""

REFRESH_CLEANED = CLEANED

COMPACT_PRICE_HISTORY = """
    SELECT vin, date, min(id) AS id, first(price ORDER BY id) AS price,
        count(*) - 1 AS rows_removed, count(DISTINCT price) > 1 AS conflicting
    FROM price_history GROUP BY vin, date"""

BACKFILL_SEEN_DATES = """
    WITH evidence AS (
        SELECT vin, min(date) AS earliest, max(date) AS latest FROM (
            SELECT vin, date FROM price_history
            UNION ALL SELECT vin, unnest([first_seen, last_seen]) FROM listings
        ) GROUP BY vin
    )
    SELECT vin, coalesce(l.first_seen, earliest) AS first_seen,
        coalesce(l.last_seen, latest) AS last_seen,
        (l.first_seen IS NULL OR l.last_seen IS NULL) AND earliest IS NOT NULL AS repaired
    FROM listings l JOIN evidence USING (vin)"""

_IS_DEFAULT = " AND ".join(
    f"""(NOT EXISTS (FROM facets WHERE facet = '{facet}')
        OR {facet} IN (SELECT label FROM facets WHERE facet = '{facet}' AND is_default))"""
    for facet in ("model", "year")
)
_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{selection}' AS selection, '{report}' AS report, count(*) AS row_count,
        coalesce(sum({column}), 0)::DOUBLE AS total
    FROM (WITH selected AS (FROM cleaned WHERE {condition}) {REPORTS[report]})"""
    for selection, condition in (("whole", "true"), ("default", _IS_DEFAULT))
    for report, column in (
        ("deal_alerts", "discount"),
        ("sold_yesterday", "vehicles_sold"),
        ("added_today", "vehicles_added"),
        ("model_year_summary", "avg_price"),
        ("market_summary", "vehicles_seen"),
        ("removal_ratios", "removed"),
        ("price_trend", "avg_price"),
    )
)

PUBLISH_MARKET_REPORTS = f"""
    WITH cleaned AS ({CLEANED}), facets AS ({FACET_VALUES}) {_CONTROL_TOTALS}"""

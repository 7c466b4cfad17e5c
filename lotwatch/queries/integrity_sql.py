"""DuckDB reference SQL for the ``integrity`` queries."""

from lotwatch.queries.inputs_sql import REPORT_DAY_SQL

STORE_AUDIT = """
    SELECT * FROM (
        SELECT vin, 'orphan_history' AS problem, count(*) AS amount
        FROM price_history ANTI JOIN listings USING (vin) GROUP BY vin
        UNION ALL
        SELECT vin, 'repeated_day', count(*)
        FROM (SELECT vin FROM price_history GROUP BY vin, date HAVING count(*) > 1) GROUP BY vin
        UNION ALL
        SELECT vin, 'shared_listing_id', count(*) OVER (PARTITION BY listing_id) - 1
        FROM listings WHERE listing_id IS NOT NULL
        UNION ALL
        SELECT vin, 'missing_dates', (first_seen IS NULL)::INT + (last_seen IS NULL)::INT
        FROM listings
        UNION ALL
        SELECT vin, 'price_not_logged', 1
        FROM listings ANTI JOIN price_history USING (vin) WHERE price IS NOT NULL
    ) WHERE amount > 0"""

SOLD_SIGNAL_CHECK = f"""
    WITH later AS (SELECT * FROM verifications WHERE obs_date > {REPORT_DAY_SQL}), fates AS (
        SELECT {REPORT_DAY_SQL} - last_seen AS days_unseen,
            CASE WHEN vin IN (SELECT vin FROM observations WHERE obs_date > {REPORT_DAY_SQL})
                    OR vin IN (SELECT vin FROM later WHERE outcome = 'listed') THEN 'back'
                WHEN vin IN (SELECT vin FROM later WHERE outcome = 'unlisted') THEN 'gone'
            END AS fate
        FROM listings WHERE last_seen IS NOT NULL
    )
    SELECT days_unseen, count(*) AS vehicles, count(*) FILTER (fate = 'back') AS came_back,
        count(*) FILTER (fate = 'gone') AS confirmed_gone,
        count(*) FILTER (fate IS NULL) AS no_evidence, came_back / vehicles AS return_rate
    FROM fates GROUP BY days_unseen"""

RELISTED_VEHICLES = """
    WITH ads AS (
        SELECT vin, listing_id, min(day) AS first_day, max(day) AS last_day FROM (
            SELECT vin, listing_id, obs_date AS day FROM observations
            UNION ALL SELECT vin, listing_id, first_seen FROM listings
            UNION ALL SELECT vin, listing_id, last_seen FROM listings
        ) WHERE vin <> '' AND listing_id <> '' AND day IS NOT NULL GROUP BY ALL
    )
    SELECT *, row_number() OVER w AS ad_number, first_day - lag(last_day) OVER w AS gap_days
    FROM ads WINDOW w AS (PARTITION BY vin ORDER BY first_day, listing_id)
    QUALIFY count(*) OVER (PARTITION BY vin) > 1"""

VEHICLE_IDENTITY_GROUPS = """
    WITH RECURSIVE ads AS (
        SELECT vin, nullif(listing_id, '') AS listing_id FROM listings WHERE vin <> ''
        UNION SELECT vin, nullif(listing_id, '') FROM observations WHERE vin <> ''
    ), links AS (
        SELECT DISTINCT a.vin AS origin, b.vin AS target FROM ads a JOIN ads b USING (listing_id)
    ), reach(vin, other) AS (
        SELECT vin, vin FROM ads
        UNION SELECT vin, target FROM reach JOIN links ON other = origin
    ), members AS (
        SELECT vin, min(other) AS group_vin FROM reach GROUP BY vin
    ), sizes AS (
        SELECT group_vin, count(DISTINCT vin) AS group_vins, count(DISTINCT listing_id) AS group_ads
        FROM members JOIN ads USING (vin) GROUP BY group_vin
    )
    SELECT vin, group_vin, group_vins, group_ads FROM members JOIN sizes USING (group_vin)"""

FREQUENT_VINS = """
    SELECT vin, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM observations WHERE vin <> '' GROUP BY vin QUALIFY 500 * estimated_rows >= total_rows"""

"""DuckDB reference SQL for the ``shopping`` queries."""

from lotwatch.queries.inputs_sql import (
    CLASSIFIED,
    CLEANED,
    DAILY_PRICES,
    HAS_PEERS,
    IS_DEAL,
    peer_discounts_sql,
)

_ACTIVE_LISTINGS = f"SELECT * FROM ({CLASSIFIED}) WHERE status = 'active' AND price > 0 AND {HAS_PEERS}"
_PEER_PARTITION = "PARTITION BY year, model, trim"

LANDED_COST_RANKING = f"""
    SELECT year, model, trim, row_number() OVER ({_PEER_PARTITION} ORDER BY landed_cost, vin)::INT AS place,
        vin, dealer, price, landed_cost, distance IS NOT NULL AS distance_known
    FROM (SELECT *, price + coalesce(shipping_cost, 0) AS landed_cost FROM ({_ACTIVE_LISTINGS}))
    QUALIFY place <= 10"""

LOCAL_VS_NATIONAL = f"""
    WITH offers AS (
        SELECT year, model, trim,
            CASE WHEN search_scope = 'local' THEN price::DOUBLE END AS near,
            CASE WHEN search_scope = 'national' THEN price + shipping_cost END AS far
        FROM ({_ACTIVE_LISTINGS})
    )
    SELECT year, model, trim, count(near) AS local_offers, count(far) AS national_offers,
        median(near) AS local_median, median(far) AS national_median,
        median(near) - median(far) AS saving, count(*) FILTER (far < usual) AS national_cheaper
    FROM (SELECT *, median(near) OVER ({_PEER_PARTITION}) AS usual FROM offers)
    GROUP BY year, model, trim HAVING count(near) > 0 AND count(far) > 0"""

PRICE_OUTLIERS = f"""
    WITH centred AS (
        SELECT vin, year, model, trim, price, median(price::DOUBLE) OVER ({_PEER_PARTITION}) AS median_price
        FROM ({CLASSIFIED}) WHERE price IS NOT NULL AND {HAS_PEERS}
    )
    SELECT *, median(abs(price - median_price)) OVER ({_PEER_PARTITION}) AS spread,
        if(price < median_price, 'low', 'high') AS side
    FROM centred
    QUALIFY count(*) OVER ({_PEER_PARTITION}) >= 5 AND spread > 0
        AND abs(price - median_price) > 5 * spread"""

COMPARABLE_LISTINGS = f"""
    WITH offers AS (SELECT * FROM ({_ACTIVE_LISTINGS}) WHERE msrp > 0)
    SELECT own.vin,
        row_number() OVER (PARTITION BY own.vin ORDER BY abs(own.msrp - rival.msrp), rival.vin)::INT
            AS place,
        rival.vin AS rival_vin, abs(own.msrp - rival.msrp) AS msrp_gap,
        own.price - rival.price AS price_gap
    FROM offers own JOIN offers rival USING (year, model, trim)
    WHERE own.vin <> rival.vin QUALIFY place <= 5"""

DEALER_SCORECARD = f"""
    WITH cleaned AS ({CLEANED}), cut AS (
        SELECT DISTINCT vin, true AS was_cut FROM ({DAILY_PRICES})
        QUALIFY price < lag(price) OVER (PARTITION BY vin ORDER BY date)
    )
    SELECT dealer, count(*) AS vehicles, count(*) FILTER (status = 'active') AS active_vehicles,
        median(discount_rate) AS median_discount_rate,
        avg(calculated_days_on_market) AS avg_days_on_lot,
        count(*) FILTER ({IS_DEAL}) AS deals, count(was_cut) AS vehicles_cut
    FROM cleaned
    LEFT JOIN ({peer_discounts_sql("FROM cleaned")}) USING (year, model, trim)
    LEFT JOIN cut USING (vin)
    WHERE dealer IS NOT NULL GROUP BY dealer"""

_FIT_ITERATION_CTES = "".join(f""", fit_{n + 1} AS (
        SELECT * EXCLUDE (level),
            sum(price) OVER (PARTITION BY dealer) / sum(level) OVER (PARTITION BY dealer) AS factor
        FROM (
            SELECT * EXCLUDE (factor),
                sum(price) OVER ({_PEER_PARTITION}) / sum(factor) OVER ({_PEER_PARTITION}) AS level
            FROM fit_{n}
        )
    )""" for n in range(10))

DEALER_PRICE_EFFECTS = f"""
    WITH fit_0 AS (
        SELECT dealer, year, model, trim, price, 1::DOUBLE AS factor FROM ({CLASSIFIED})
        WHERE dealer IS NOT NULL AND {HAS_PEERS} AND price BETWEEN 5000 AND 150000
    ){_FIT_ITERATION_CTES}
    SELECT dealer, count(*) AS vehicles, max(factor) AS price_factor FROM fit_10 GROUP BY dealer"""

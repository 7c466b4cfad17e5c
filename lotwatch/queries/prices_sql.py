"""DuckDB reference SQL for the ``prices`` queries."""

from lotwatch.queries.inputs_sql import (
    CLASSIFIED,
    CLEANED,
    DAILY_PRICES,
    EXTENDED_HISTORY,
    HAS_PEERS,
    IS_DEAL,
    price_drops_sql,
)
from lotwatch.queries.market_sql import REPORTS, WHOLE_MARKET

_LATEST_SEEN_DATE = "(SELECT max(last_seen) FROM listings)"

LATEST_PRICES = """
    SELECT DISTINCT ON (vin) vin, date, price FROM price_history ORDER BY vin, date DESC, id"""

PRICE_DROPS = price_drops_sql(DAILY_PRICES)

PRICE_PERIODS = f"""
    WITH marked AS (
        SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY vin ORDER BY date) AS changed
        FROM ({DAILY_PRICES})
    ), numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY vin ORDER BY date) AS period FROM marked
    ), periods AS (
        SELECT vin, min(date) AS valid_from, price, count(*) AS days_logged
        FROM numbered GROUP BY vin, period, price
    )
    SELECT vin, valid_from, lead(valid_from) OVER w AS valid_to, price, days_logged,
        price - lag(price) OVER w AS price_change
    FROM periods WINDOW w AS (PARTITION BY vin ORDER BY valid_from)"""

LAST_ASKING_PRICES = f"""
    WITH gone AS (
        SELECT vin, min(obs_date) AS unlisted_on FROM verifications
        WHERE outcome = 'unlisted' GROUP BY vin
    )
    SELECT gone.vin, unlisted_on, max(date) AS last_price_date, arg_max(price, date) AS last_price,
        arg_min(price, date) AS first_price, first_price - last_price AS total_cut
    FROM gone LEFT JOIN ({EXTENDED_HISTORY}) logged ON gone.vin = logged.vin AND date <= unlisted_on
    GROUP BY gone.vin, unlisted_on"""

PRICE_TREND = WHOLE_MARKET + REPORTS["price_trend"]

PRICE_TREND_FILLED = f"""
    WITH logged AS ({DAILY_PRICES}), days AS (
        SELECT vin, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM logged GROUP BY vin
    )
    SELECT days.date, model, trim, count(*) AS vehicles,
        count(*) FILTER (logged.date < days.date) AS carried, avg(logged.price) AS avg_price
    FROM days
    ASOF JOIN logged ON days.vin = logged.vin AND days.date >= logged.date
    JOIN ({CLASSIFIED}) labels ON labels.vin = days.vin
    WHERE model IS NOT NULL AND trim IS NOT NULL GROUP BY ALL"""

PRICE_TREND_FORECAST = f"""
    WITH points AS (SELECT *, date - DATE '2000-01-01' AS x FROM ({PRICE_TREND})), lines AS (
        SELECT model, trim, avg(x) AS mean_x, avg(avg_price) AS mean_price,
            covar_pop(x, avg_price) / var_pop(x) AS slope, count(*) AS dates_used
        FROM points GROUP BY ALL HAVING count(*) >= 3
    )
    SELECT model, trim, last_date + ahead::INT AS forecast_date,
        mean_price + slope * (forecast_date - DATE '2000-01-01' - mean_x) AS forecast_price,
        dates_used
    FROM (
        SELECT *, (SELECT max(date) FROM price_history) AS last_date, unnest(range(1, 8)) AS ahead
        FROM lines
    )"""

SAME_VEHICLE_PRICE_INDEX = f"""
    WITH priced AS (
        SELECT vin, model, date, logged.price
        FROM ({DAILY_PRICES}) logged JOIN ({CLASSIFIED}) USING (vin)
        WHERE matched AND logged.price > 0
    ), ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY model ORDER BY date) AS n FROM priced
    ), links AS (
        SELECT now.model, now.date, count(past.vin) AS paired,
            if(paired = 0, 1, sum(now.price) FILTER (past.vin IS NOT NULL) / sum(past.price))
                AS day_ratio
        FROM ranked now LEFT JOIN ranked past ON now.vin = past.vin AND now.n = past.n + 1
        GROUP BY now.model, now.date
    )
    SELECT *, 100 * product(day_ratio) OVER (PARTITION BY model ORDER BY date) AS price_index
    FROM links"""

PRICE_DROP_BACKTEST = f"""
    WITH offers AS (
        SELECT date, model, implied_msrp - logged.price AS discount,
            avg(implied_msrp - logged.price) OVER (PARTITION BY date, year, model, trim)
                AS avg_discount,
            logged.price < lag(logged.price) OVER (PARTITION BY vin ORDER BY date) AS dropped,
            {_LATEST_SEEN_DATE} - last_seen > 1 AND last_seen <= date + 7 AS gone
        FROM ({DAILY_PRICES}) logged JOIN ({CLEANED}) USING (vin)
        WHERE {HAS_PEERS} AND implied_msrp IS NOT NULL
    )
    SELECT date, model, count(*) AS drops, count(*) FILTER ({IS_DEAL}) AS alerts,
        count(*) FILTER (gone) AS drops_gone, count(*) FILTER (gone AND {IS_DEAL}) AS alerts_gone
    FROM offers WHERE dropped GROUP BY ALL"""

DAILY_INVENTORY = f"""
    WITH days AS (
        SELECT model, first_seen, last_seen, {_LATEST_SEEN_DATE} AS newest,
            unnest(generate_series(first_seen, last_seen, INTERVAL 1 DAY))::DATE AS date
        FROM ({CLASSIFIED}) WHERE matched AND first_seen <= last_seen
    ), stock AS (
        SELECT model, date, count(*) AS on_lot, count(*) FILTER (date = first_seen) AS arrivals,
            count(*) FILTER (date = last_seen AND date <> newest) AS departures
        FROM days GROUP BY ALL
    )
    SELECT *, on_lot * 7 / nullif(sum(departures) OVER week, 0) AS days_supply FROM stock
    WINDOW week AS (PARTITION BY model ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)"""

TIME_ON_MARKET_CURVE = f"""
    WITH vehicles AS (
        SELECT model, last_seen - first_seen AS days_listed, {_LATEST_SEEN_DATE} - last_seen > 1 AS gone,
            count(*) OVER (PARTITION BY model ORDER BY last_seen - first_seen DESC) AS at_risk
        FROM ({CLASSIFIED}) WHERE matched AND first_seen <= last_seen
    ), exits AS (
        SELECT model, days_listed, at_risk, count(*) AS removed
        FROM vehicles WHERE gone GROUP BY ALL
    )
    SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY model ORDER BY days_listed)
        AS share_unsold
    FROM exits"""

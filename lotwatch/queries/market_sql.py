"""DuckDB reference SQL for the ``market`` queries."""

from lotwatch.queries.inputs_sql import (
    CLASSIFIED,
    CLEANED,
    DAILY_PRICES,
    REPORT_DAY_SQL,
    HAS_PEERS,
    IS_DEAL,
    price_drops_sql,
    peer_discounts_sql,
)

CLASSIFY_YEAR = f"SELECT vin, year FROM ({CLASSIFIED})"

CLASSIFY_MAKE_MODEL = f"SELECT vin, make, model FROM ({CLASSIFIED})"

CLASSIFY_YEAR_MAKE_MODEL = f"SELECT vin, year, make, model, matched FROM ({CLASSIFIED})"

CLASSIFY_TRIM = f"SELECT vin, model, trim FROM ({CLASSIFIED})"

DAYS_ON_MARKET = (
    f"SELECT vin, implied_days_on_market, calculated_days_on_market FROM ({CLEANED})"
)

IMPUTE_MSRP = f"SELECT vin, msrp, avg_msrp, implied_msrp FROM ({CLEANED})"

DISCOUNTS = (
    f"SELECT vin, implied_msrp, implied_price, discount, discount_rate FROM ({CLEANED})"
)

FACET_VALUES = f"""
    WITH labels AS ({CLASSIFIED})
    SELECT facet, label, row_number() OVER (PARTITION BY facet ORDER BY label) AS position,
        facet = 'year' OR position <= 4 AS is_default
    FROM (SELECT 'model' AS facet, model AS label FROM labels UNION SELECT 'year', year FROM labels)
    WHERE label IS NOT NULL"""

FILTER_MARKET = f"""
    SELECT * FROM ({CLEANED})
    WHERE model IN ('CRV', 'Escape', 'Rav4', 'Tucson') AND search_scope = 'local'
        AND year IN ('2024', '2025')"""

# Each of the seven reports reads cleaned listings from a table named ``selected``.
REPORTS = {
    "deal_alerts": f"""
        SELECT vin, year, make, model, trim, price, implied_msrp, discount, discount_rate,
            avg_discount, dealer, location,
            CASE WHEN first_seen = {REPORT_DAY_SQL} THEN 'new listing' ELSE 'price drop' END AS alert_type,
            price IS NOT NULL AND msrp IS NOT NULL AS has_true_values
        FROM selected JOIN ({peer_discounts_sql("FROM selected")}) USING (year, model, trim)
        WHERE {IS_DEAL}
            AND (first_seen = {REPORT_DAY_SQL} OR vin IN (SELECT vin FROM ({price_drops_sql(DAILY_PRICES)})))""",
    "sold_yesterday": f"""
        SELECT model, trim, count(*) AS vehicles_sold, avg(discount) AS avg_discount,
            avg(price) AS avg_price
        FROM selected WHERE last_seen = {REPORT_DAY_SQL} - 1 AND model IS NOT NULL AND trim IS NOT NULL
        GROUP BY ALL""",
    "added_today": f"""
        SELECT model, trim, count(*) AS vehicles_added, avg(discount) AS avg_discount,
            avg(price) AS avg_price
        FROM selected WHERE first_seen = {REPORT_DAY_SQL} AND model IS NOT NULL AND trim IS NOT NULL
        GROUP BY ALL""",
    "model_year_summary": f"""
        SELECT model, trim, avg(price) AS avg_price, avg(discount) AS avg_discount,
            avg(implied_days_on_market) AS avg_implied_days, avg(days_on_market) AS avg_actual_days
        FROM selected WHERE year = '2025' AND {HAS_PEERS} GROUP BY ALL""",
    "market_summary": f"""
        SELECT year, make, model, trim, count(DISTINCT vin) AS vehicles_seen,
            avg(calculated_days_on_market) AS avg_days_on_lot, avg(price) AS avg_price,
            avg(discount) AS avg_discount, avg(discount_rate) AS avg_discount_rate
        FROM selected WHERE {HAS_PEERS} AND make IS NOT NULL GROUP BY ALL""",
    "removal_ratios": f"""
        SELECT *, removed / if(active = 0, 1, active) AS removed_ratio,
            added_today / if(removed = 0, 1, removed) AS net_ratio
        FROM (
            SELECT year, model, trim, count(*) FILTER (gone IS NOT TRUE) AS active,
                count(*) FILTER (gone) AS removed,
                count(*) FILTER (first_seen = {REPORT_DAY_SQL}) AS added_today
            FROM (SELECT *, max(last_seen) OVER () - last_seen > 1 AS gone FROM selected)
            WHERE {HAS_PEERS} GROUP BY ALL
        )""",
    "price_trend": f"""
        SELECT date, model, trim, avg(logged.price) AS avg_price, count(*) AS vehicles
        FROM ({DAILY_PRICES}) logged JOIN selected USING (vin)
        WHERE model IS NOT NULL AND trim IS NOT NULL GROUP BY ALL""",
}

WHOLE_MARKET = f"WITH selected AS ({CLEANED})"

DEAL_ALERTS = WHOLE_MARKET + REPORTS["deal_alerts"]

SOLD_YESTERDAY = WHOLE_MARKET + REPORTS["sold_yesterday"]

ADDED_TODAY = WHOLE_MARKET + REPORTS["added_today"]

MODEL_YEAR_SUMMARY = WHOLE_MARKET + REPORTS["model_year_summary"]

MARKET_SUMMARY = WHOLE_MARKET + REPORTS["market_summary"]

REMOVAL_RATIOS = WHOLE_MARKET + REPORTS["removal_ratios"]

FLAG_TRUE_VALUES = f"SELECT * FROM ({DEAL_ALERTS}) WHERE has_true_values"

NEW_LISTING_ALERTS = f"""
    SELECT * EXCLUDE (has_true_values) FROM ({DEAL_ALERTS}) WHERE alert_type = 'new listing'"""

PEER_DISCOUNTS = peer_discounts_sql(CLEANED)

PRICE_DROP_ALERTS = f"""{WHOLE_MARKET}
    SELECT vin, year, model, trim, search_scope, price, drop_amount, discount, avg_discount
    FROM selected
    JOIN ({peer_discounts_sql("FROM selected WHERE search_scope = 'local'")})
        USING (year, model, trim)
    JOIN ({price_drops_sql(DAILY_PRICES)}) USING (vin)
    WHERE {IS_DEAL} AND price IS NOT NULL AND msrp IS NOT NULL"""


def _format_integer_sql(expr: str, pattern: str) -> str:
    rounded = f"round({expr}, 6)"
    digits = f"format('{pattern}', round_even(abs({rounded}), 0)::HUGEINT)"
    return f"if({rounded} < 0, '-', '') || {digits}"


FORMAT_REPORT = f"""
    SELECT year, make, model, trim, vehicles_seen,
        '$' || {_format_integer_sql("avg_price", "{:,}")} AS avg_price,
        '$' || {_format_integer_sql("avg_discount", "{:,}")} AS avg_discount,
        {_format_integer_sql("avg_discount_rate * 100", "{}")} || '%' AS avg_discount_rate
    FROM ({MARKET_SUMMARY})"""

VEHICLE_RECENCY = f"SELECT vin, last_seen, {REPORT_DAY_SQL} - last_seen AS days_since_seen FROM listings"

REMOVAL_STATUS = f"""
    SELECT vin, last_seen, {REPORT_DAY_SQL} - last_seen AS days_since_seen,
        if(max(last_seen) OVER () - last_seen > 1, 'removed', 'active') AS market_status,
        coalesce(first_seen = {REPORT_DAY_SQL}, false) AS added_today
    FROM listings"""


def _filter_totals_sql(*group_cols: str) -> str:
    columns = ("model", "search_scope", "year")
    select_list = ", ".join(
        name if name in group_cols else f"'*' AS {name}" for name in columns
    )
    not_null_filter = " AND ".join(
        ["true", *(f"selected.{name} IS NOT NULL" for name in group_cols)]
    )
    return f"""
    SELECT '{"+".join(group_cols) or "none"}' AS filters, {select_list}, count(*) AS vehicles,
        count(DISTINCT dealer) AS dealers, avg(price) AS avg_price, avg(discount) AS avg_discount
    FROM selected WHERE {not_null_filter} GROUP BY ALL HAVING count(*) > 0"""


MARKET_FILTER_TOTALS = WHOLE_MARKET + " UNION ALL ".join(
    _filter_totals_sql(*model, *scope, *year)
    for model in ([], ["model"])
    for scope in ([], ["search_scope"])
    for year in ([], ["year"])
)

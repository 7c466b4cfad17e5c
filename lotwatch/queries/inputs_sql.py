"""DuckDB SQL for the intermediate results that many queries share.

These statements favour the obvious formulation over the scalable one. They share nothing with
the operators but the table of title rules, so that agreement between the two means something.
"""

from string import ascii_lowercase, ascii_uppercase

from lotwatch.functions.titles import DEFAULT_RULES, TitleRules
from lotwatch.queries.defaults import REPORT_DAY

REPORT_DAY_SQL = f"DATE '{REPORT_DAY}'"
HAS_PEERS = "year IS NOT NULL AND model IS NOT NULL AND trim IS NOT NULL"
IS_DEAL = "discount > 1.1::DOUBLE * avg_discount + 1e-6"

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _values_clause(rows: list[tuple]) -> str:
    cells = (
        ", ".join("NULL" if cell is None else repr(cell) for cell in row)
        for row in rows
    )
    return "VALUES " + ", ".join(f"({row})" for row in cells)


def classify_sql(rows: str, rules: TitleRules = DEFAULT_RULES) -> str:
    """The rows of a table with year, make, model, trim and matched."""
    families = _values_clause(
        [
            (rank, list(family.texts), family.make, family.model, family.other_trim)
            for rank, family in enumerate(rules.families)
        ]
    )
    trims = _values_clause(
        [
            (rank, family.model, trim.text, trim.unless, trim.label or trim.text)
            for family in rules.families
            for rank, trim in enumerate(family.trims)
        ]
    )
    return f"""
    WITH titles AS (
        SELECT DISTINCT title, translate(title, '{ascii_uppercase}', '{ascii_lowercase}') AS folded
        FROM {rows}
    ), families AS (
        SELECT DISTINCT ON (title) title, folded, make, model, other_trim
        FROM titles JOIN ({families}) rule(rank, texts, make, model, other_trim)
            ON list_bool_and([contains(folded, lower(text)) FOR text IN texts])
        ORDER BY title, rank
    ), trims AS (
        SELECT title, arg_min(label, rank) AS label
        FROM families JOIN ({trims}) rule(rank, model, text, unless, label) USING (model)
        WHERE contains(folded, lower(text)) AND contains(folded, lower(unless)) IS NOT TRUE
        GROUP BY title
    )
    SELECT source.*,
        [y FOR y IN {list(rules.years)} IF contains(title, y)][1] AS year,
        coalesce(families.make, title) AS make,
        coalesce(families.model, title) AS model,
        if(families.model IS NULL, title, coalesce(label, other_trim)) AS trim,
        families.model IS NOT NULL AS matched
    FROM {rows} AS source LEFT JOIN families USING (title) LEFT JOIN trims USING (title)"""


def clean_listings_sql(rules: TitleRules) -> str:
    return f"""
    SELECT * EXCLUDE (matched),
        CASE WHEN days_on_market IS NULL THEN last_seen - first_seen END AS implied_days_on_market,
        coalesce(days_on_market, implied_days_on_market) AS calculated_days_on_market,
        avg(msrp) FILTER ({HAS_PEERS}) OVER (PARTITION BY year, model, trim) AS avg_msrp,
        coalesce(msrp, avg_msrp) AS implied_msrp,
        coalesce(price, implied_msrp) AS implied_price,
        implied_msrp - implied_price AS discount,
        discount / nullif(implied_msrp, 0) AS discount_rate
    FROM ({classify_sql("listings", rules)})"""


CLASSIFIED = classify_sql("listings")

CLEANED = clean_listings_sql(DEFAULT_RULES)

DAILY_PRICES = """
    SELECT DISTINCT ON (vin, date) vin, date, price FROM price_history ORDER BY vin, date, id"""

EXTENDED_HISTORY = """
    SELECT DISTINCT ON (vin, date) vin, date, price, added FROM (
        SELECT vin, date, price, false AS added, id FROM price_history
        UNION ALL
        SELECT vin, obs_date, price, true, seq FROM observations
        WHERE vin <> '' AND price IS NOT NULL
    ) ORDER BY vin, date, added, id"""


def price_drops_sql(daily_prices: str) -> str:
    return f"""
    SELECT vin, date AS date_latest, price AS price_latest,
        lag(date) OVER days AS date_prev, lag(price) OVER days AS price_prev,
        price_prev - price AS drop_amount
    FROM ({daily_prices})
    WINDOW days AS (PARTITION BY vin ORDER BY date)
    QUALIFY lead(date) OVER days IS NULL AND price < price_prev"""


def peer_discounts_sql(cleaned: str) -> str:
    return f"""
    SELECT year, model, trim, avg(discount) AS avg_discount, count(discount) AS discounts_used
    FROM ({cleaned}) WHERE {HAS_PEERS} GROUP BY ALL"""

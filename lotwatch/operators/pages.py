"""Parse tables of HTML pages into structured rows.

Pages are parsed in the scan stage and their bodies dropped immediately, so HTML is never
shuffled. This is the only step that runs Python for every row; filter pages before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from lotwatch.functions import fields, markup
from lotwatch.functions.text import parse_integer
from lotwatch.scaling.bloom import prefilter_by_keys
from lotwatch.sources.tables import BOOLEAN, STRING

# Serialise the parser with the task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

FETCH = ["url", "obs_date"]
CARD_TEXTS = ["title", "dealer", "location", "price_text", "msrp_text", "image_url"]

# An Arrow batch holds thousands of pages; convert only this many to Python objects at a time.
_PAGES_AT_A_TIME = 256


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, STRING) for name in names])


PARSED_CARDS = StructField(
    "cards", ArrayType(_build_string_schema("listing_id", *CARD_TEXTS, "href"))
)
_DETAIL = StructField(
    "detail",
    _build_string_schema("vin", "mileage_text", "price_text", "days_text").add(
        "unlisted", BOOLEAN
    ),
)


def _parse(
    pages: DataFrame,
    selectors: Mapping[str, str],
    extract: Callable,
    result: StructField,
) -> DataFrame:
    """Replace the ``html`` column with the result of ``extract`` on the matched elements."""
    name = result.name
    arrow_type = to_arrow_type(result.dataType)
    matcher_cls = markup.SelectorMatcher

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = matcher_cls(selectors).find
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_AT_A_TIME):
                chunk = batch.slice(start, _PAGES_AT_A_TIME)
                bodies = chunk.column("html").to_pylist()
                parsed = [
                    extract(find((body or b"").decode(errors="replace")))
                    for body in bodies
                ]
                yield chunk.append_column(
                    name, pa.array(parsed, arrow_type)
                ).drop_columns("html")

    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    binary_pages = pages.withColumn("html", F.expr("CAST(html AS BINARY)"))
    return binary_pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, result])
    )


def parse_result_pages(
    result_pages: DataFrame, selectors: Mapping[str, str] = markup.CARD_SELECTORS
) -> DataFrame:
    """Replace each search page's HTML with a ``cards`` array of raw text fields."""
    return _parse(result_pages, selectors, markup.read_cards, PARSED_CARDS)


def with_absolute_urls(parsed_pages: DataFrame, site_root: str) -> DataFrame:
    """Prefix the ``href`` of each card in the parsed search pages with ``site_root``."""

    def prefix_href(card: Column) -> Column:
        return card.withField("href", F.concat(F.lit(site_root), card["href"]))

    return parsed_pages.withColumn("cards", F.transform("cards", prefix_href))


def keep_first_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate pages by URL and date, keeping the earliest fetch."""
    value_cols = [name for name in parsed_pages.columns if name not in FETCH]
    earliest = F.min_by(F.struct(*value_cols), "seq").alias("page")
    return parsed_pages.groupBy(FETCH).agg(earliest).select(*FETCH, "page.*")


def flatten_parsed_cards(parsed_pages: DataFrame, site_root: str) -> DataFrame:
    """Explode parsed search pages to one row per card, keyed by ``page_seq`` and ``position``."""
    cards = parsed_pages.selectExpr(
        "seq", "search_scope", "obs_date", "posexplode(cards)"
    )
    flattened = cards.selectExpr(
        "seq AS page_seq", "pos + 1 AS position", "search_scope", "obs_date", "col.*"
    )
    return flattened.withColumn("url", F.concat(F.lit(site_root), "href")).drop("href")


def extract_card_attributes(result_pages: DataFrame, site_root: str) -> DataFrame:
    """Return one row per search result card, with its raw text fields and detail page URL."""
    pages = result_pages.select("seq", "search_scope", "obs_date", "html")
    return flatten_parsed_cards(parse_result_pages(pages), site_root)


def extract_page_listing_ids(result_pages: DataFrame) -> DataFrame:
    """Replace each search page's HTML with a ``listing_ids`` array."""
    parsed = parse_result_pages(result_pages, {"card": markup.CARD_SELECTORS["card"]})
    return parsed.withColumn("listing_ids", F.col("cards.listing_id")).drop("cards")


def explode_cards(result_pages: DataFrame) -> DataFrame:
    """Return the listing id at each position of each search page."""
    pages = extract_page_listing_ids(
        result_pages.select("seq", "search_scope", "obs_date", "html")
    )
    return pages.selectExpr("*", "posexplode(listing_ids)").selectExpr(
        "seq AS page_seq",
        "pos + 1 AS position",
        "col AS listing_id",
        "search_scope",
        "obs_date",
    )


def detail_specs(
    detail_pages: DataFrame, selectors: Mapping[str, str] = markup.DETAIL_SELECTORS
) -> DataFrame:
    """Extract the VIN, mileage, price, listing age and unlisted flag from each detail page."""
    pages = detail_pages.select("seq", *FETCH, "html")
    days = parse_integer(F.col("detail.days_text"))
    return _parse(pages, selectors, markup.read_detail, _DETAIL).select(
        "seq",
        *FETCH,
        "detail.vin",
        fields.odometer_miles(F.col("detail.mileage_text")).alias("mileage"),
        fields.asking_price(F.col("detail.price_text")).alias("price"),
        days.alias("days_on_market"),
        fields.listing_date(F.col("obs_date"), days).alias("date_added"),
        "detail.unlisted",
    )


def parse_required_details(detail_pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``detail_specs`` for the first fetch per URL and date of pages matching ``keys``.

    ``keys`` has a ``url`` column and optionally ``obs_date``. A Bloom filter drops other pages
    before parsing. It can admit false positives, so the result is meant to be joined.
    """
    return keep_first_fetches(
        detail_specs(prefilter_by_keys(detail_pages, keys, keys.columns))
    )

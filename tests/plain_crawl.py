"""Unoptimized pure-Python reference implementation of the crawl jobs, using a full DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from datetime import date, timedelta
from html.parser import HTMLParser

from lotwatch.queries.defaults import SITE_ROOT
from lotwatch.sources.tables import AD_FIELDS


class Element:
    def __init__(self, tag: str, attributes: dict, parent: Element | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def descendants(self) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def matches(self, steps: list[str], card: Element | None = None) -> bool:
        """Match a descendant selector. If ``card`` is given, elements of other cards never match."""
        tag, _, class_name = steps[-1].partition(".")
        if self.tag != tag or (
            class_name and class_name not in self.attributes.get("class", "").split()
        ):
            return False
        if card and self.innermost_card() not in (card, None):
            return False
        ancestor = self.parent
        while steps[:-1] and ancestor and not ancestor.matches(steps[:-1], card):
            ancestor = ancestor.parent
        return ancestor is not None

    def select(self, selector: str) -> list[Element]:
        return [
            element
            for element in self.descendants()
            if element.matches(selector.split())
        ]

    def texts(self) -> Iterator[tuple[Element, str]]:
        """Yield ``(parent, text)`` for each descendant text node."""
        for child in self.children:
            yield from [(self, child)] if isinstance(child, str) else child.texts()

    def raw_text(self) -> str:
        return "".join(text for _, text in self.texts())

    def first(self, selector: str) -> str | None:
        return next(
            (element.raw_text().strip() for element in self.select(selector)), None
        )

    def innermost_card(self) -> Element | None:
        if self.matches(["div.vehicle-card"]) and self.attributes.get(
            "data-listing-id"
        ):
            return self
        return self.parent and self.parent.innermost_card()

    def field(self, selector: str, attribute: str | None = None) -> str | None:
        """Return the text or attribute of the first match in this card, excluding nested cards."""
        for element in self.descendants():
            if element.matches(selector.split(), self):
                card_texts = (
                    text
                    for parent, text in element.texts()
                    if parent.innermost_card() is self
                )
                return (
                    element.attributes.get(attribute)
                    if attribute
                    else "".join(card_texts).strip()
                )
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_startendtag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.children.append(element)

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("img", "br", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def number(text: str | None, pattern: str = "[+-]?[0-9]+") -> int | None:
    if (
        text is not None
        and re.fullmatch(pattern, text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def dollars(text: str | None, marker: str) -> int | None:
    if marker not in (text or ""):
        return None
    return number(re.sub("[$,]", "", text.replace(marker, "")).strip())


def cards(result_pages: list[dict]) -> list[dict]:
    rows = []
    for page in result_pages:
        elements = parse_html(page["html"]).select("div.vehicle-card")
        cards_with_id = [
            card for card in elements if card.attributes.get("data-listing-id")
        ]
        for position, card in enumerate(cards_with_id, 1):
            href = card.field("a.image-gallery-link", "href")
            location = card.field("div.miles-from")
            distance_text = (location or "").rpartition("(")[2].partition("mi.")[0]
            distance = number(distance_text.strip().replace(",", ""), "[0-9]+")
            row = dict(
                page_seq=page["seq"],
                position=position,
                listing_id=card.attributes["data-listing-id"],
                search_scope=page["search_scope"],
                obs_date=page["obs_date"],
                title=card.field("h2.title"),
                dealer=card.field("div.dealer-name strong"),
                location=location,
                price_text=card.field("span.primary-price"),
                msrp_text=card.field("span.secondary-price"),
                image_url=card.field("img.vehicle-image", "src"),
                url=None if href is None else SITE_ROOT + href,
                distance=distance,
                shipping_cost=distance * 0.75 if distance else None,
            )
            row["price"] = dollars(row["price_text"], "$")
            row["msrp"] = dollars(row["msrp_text"], "MSRP")
            rows.append(row)
    return rows


def _find_values_by_label(root: Element, label: str) -> list[str | None]:
    values = []
    for term in root.select("dt"):
        if term.raw_text().strip().lower() == label:
            siblings = term.parent.children[term.parent.children.index(term) :]
            texts = (
                e.raw_text().strip() for e in siblings if getattr(e, "tag", "") == "dd"
            )
            values.append(next(texts, None))
    return values


def detail(page: dict) -> dict:
    root = parse_html(page["html"])
    mileage_text = [
        "",
        *(text for text in _find_values_by_label(root, "mileage") if text is not None),
    ][-1]
    days = number(root.first("div.price-history-summary div.listed-time strong"))
    try:
        date_added = page["obs_date"] - timedelta(days=days) if days else None
    except OverflowError:
        date_added = None
    notices = root.select("spark-notification.unlisted-notification")
    return dict(
        page,
        vin=[None, *_find_values_by_label(root, "vin")][-1],
        mileage=number(re.sub(r" mi\.|,", "", mileage_text), "[0-9]+"),
        price=dollars(root.first("span.primary-price"), "$"),
        days_on_market=days,
        date_added=date_added,
        unlisted=any("open" in notice.attributes for notice in notices),
    )


def deduplicate_pages(pages: list[dict]) -> dict[tuple, dict]:
    latest_first = sorted(pages, key=lambda page: -page["seq"])
    return {(page["url"], page["obs_date"]): page for page in latest_first}


def accepted(fetch_log: list[dict]) -> tuple[list[dict], list[dict]]:
    """Deduplicate successful fetches and split them into result pages and detail pages."""
    successful_attempts = [
        attempt
        for attempt in fetch_log
        if attempt["html"] is not None
        if attempt["method"] == "selenium"
        or (attempt["status_code"] == 200 and attempt["html"].strip())
    ]
    result_pages, detail_pages = [], []
    for page in deduplicate_pages(successful_attempts).values():
        scope = "national" if page["url"].endswith("maximum_distance=all") else "local"
        destination = (
            result_pages
            if page["url"].startswith(f"{SITE_ROOT}/search/?")
            else detail_pages
        )
        destination.append(dict(page, search_scope=scope))
    return result_pages, detail_pages


def build_full_record(card: dict, pages: dict[tuple, dict]) -> dict | None:
    if page := pages.get((card["url"], card["obs_date"])):
        details = detail(page)
        detail_fields = ("vin", "price", "mileage", "days_on_market", "date_added")
        return card | {name: details[name] for name in detail_fields}
    return None


def select_cards(result_pages: list[dict]) -> list[dict]:
    ordered_cards = sorted(
        cards(result_pages), key=lambda card: (card["page_seq"], card["position"])
    )
    cards_by_key = {}
    for card in sorted(ordered_cards, key=lambda card: card["search_scope"] != "local"):
        cards_by_key.setdefault((card["listing_id"], card["obs_date"]), card)
    return list(cards_by_key.values())


def records(
    result_pages: list[dict], detail_pages: list[dict], listings: list[dict]
) -> list[dict]:
    vin_by_listing_id = {
        row["listing_id"]: row["vin"]
        for row in sorted(listings, key=lambda row: row["vin"])
    }
    pages, rows = deduplicate_pages(detail_pages), []
    for card in select_cards(result_pages):
        if card["listing_id"] in vin_by_listing_id:
            update_fields = (
                "obs_date",
                "page_seq",
                "position",
                "listing_id",
                "price",
                "search_scope",
            )
            price_update = {name: card[name] for name in update_fields}
            rows.append(
                price_update
                | dict(route="known", vin=vin_by_listing_id[card["listing_id"]])
            )
        elif record := build_full_record(card, pages):
            rows.append(record | dict(route="new"))
    return sorted(
        (r for r in rows if r["vin"]), key=lambda r: (r["page_seq"], r["position"])
    )


class ReferenceMarket:
    """In-memory listings keyed by VIN and prices by (VIN, date), updated one record at a time."""

    def __init__(self, listings: list[dict], history: list[dict]):
        self.listings = {row["vin"]: dict(row) for row in listings}
        latest_first = sorted(history, key=lambda row: -row["id"])
        self.prices = {(row["vin"], row["date"]): row["price"] for row in latest_first}
        self.retired: list[tuple[str, date]] = []
        self.unresolved: list[dict] = []

    def save(self, record: dict) -> None:
        vin, day = record["vin"], record["obs_date"]
        ad_values = {name: record.get(name) for name in AD_FIELDS}
        row = self.listings.setdefault(
            vin, ad_values | dict(first_seen=day, last_seen=day, status="active")
        )
        if row["last_seen"] is None or row["last_seen"] <= day:
            row.update(price=record["price"], last_seen=day)
        if row["first_seen"] and row["first_seen"] > day:
            row["first_seen"] = day
        if record["price"] is not None:
            self.prices.setdefault((vin, day), record["price"])

    def verify(self, day: date, detail_pages: list[dict]) -> dict[str, dict]:
        pages = deduplicate_pages(detail_pages)
        checks = {}
        for vin, row in self.listings.items():
            if row["status"] != "active" or (row["last_seen"] or day) >= day:
                continue
            check = checks[vin] = dict(vin=vin, url=row["url"], outcome="fetch_failed")
            if (row["url"], day) not in pages:
                continue
            details = detail(pages[row["url"], day])
            if details["unlisted"]:
                check["outcome"], row["status"] = "unlisted", "inactive"
                self.retired.append((vin, day))
                continue
            check.update(outcome="listed", price=details["price"])
            row.update(last_seen=day, price=details["price"] or row["price"])
            if details["price"] and (vin, day) not in self.prices:
                self.prices[vin, day] = check["logged_price"] = details["price"]
        return checks

    def save_checks(self, checks: list[dict], log_prices: bool) -> None:
        previous_last_seen = {
            vin: row["last_seen"] or date.min for vin, row in self.listings.items()
        }
        for check in sorted(
            checks, key=lambda check: (check["obs_date"], check["seq"])
        ):
            vin, day, price = check["vin"], check["obs_date"], check["price"]
            row = self.listings.get(vin)
            if row and check["outcome"] == "unlisted":
                row["status"] = "inactive"
            elif row and check["outcome"] == "listed":
                row["last_seen"] = max(row["last_seen"] or day, day)
                if price and day >= previous_last_seen[vin]:
                    row["price"] = price
                if price and log_prices:
                    self.prices.setdefault((vin, day), price)

    def run_day(
        self, day: date, result_pages: list[dict], detail_pages: list[dict]
    ) -> None:
        daily_result_pages = [page for page in result_pages if page["obs_date"] == day]
        daily_records = records(
            daily_result_pages, detail_pages, list(self.listings.values())
        )
        for record in daily_records:
            self.save(record)
        self.verify(day, detail_pages)

        vin_by_listing_id = {r["listing_id"]: r["vin"] for r in daily_records}
        pages = deduplicate_pages(detail_pages)
        for card in self.unresolved:
            if card["later_vin"] is None and card["listing_id"] in vin_by_listing_id:
                card.update(
                    identified_on=day, later_vin=vin_by_listing_id[card["listing_id"]]
                )
        for card in select_cards(daily_result_pages):
            if card["listing_id"] not in vin_by_listing_id:
                reason = "no_vin" if (card["url"], day) in pages else "no_page"
                reason = "no_link" if card["url"] is None else reason
                self.unresolved.append(dict(card, reason=reason, later_vin=None))

    def with_history_totals(self) -> list[dict]:
        day_counts = Counter(vin for vin, _ in self.prices)
        latest_prices = {vin: price for (vin, _), price in sorted(self.prices.items())}
        return [
            dict(
                row,
                history_days=day_counts[vin],
                last_logged_price=latest_prices.get(vin),
            )
            for vin, row in self.listings.items()
        ]

"""Extract raw text fields from an HTML page. All casting and value matching happens in Spark.

Crawled pages are not XML, so Spark's XPath functions reject them, and a regex alone cannot
handle nesting. This parser makes a single pass over the tags without building a DOM. Unclosed
elements end with their parent or the page, unmatched end tags are ignored, and comments, scripts
and styles are skipped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from lotwatch.functions.text import WHITE_SPACE

# CSS selectors for each field. Only tag, class and descendant selectors are supported.
CARD_SELECTORS = {
    "card": "div.vehicle-card",
    "title": "h2.title",
    "dealer": "div.dealer-name strong",
    "location": "div.miles-from",
    "price_text": "span.primary-price",
    "msrp_text": "span.secondary-price",
    "image_url": "img.vehicle-image",
    "href": "a.image-gallery-link",
}
DETAIL_SELECTORS = {
    "price_text": "span.primary-price",
    "days_text": "div.price-history-summary div.listed-time strong",
    "notice": "spark-notification.unlisted-notification",
    "label": "dt",
    "value": "dd",
}
_CARD_ID = "data-listing-id"
_CARD_ATTRIBUTES = {"image_url": "src", "href": "href"}

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Capture only complete tags. Truncated markup consumes the rest of the page to avoid rescanning.
_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
           | script[\s/>].*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
           | style[\s/>].*?(?:</style(?=[\s/>])[^>]*+>?|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>
           | /?[a-z].*
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?[^\s/>]+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_OUTSIDE = frozenset([()])


def _unescape_html(text: str) -> str:
    # Truncate numeric entities: Python rejects very long ints, and eight digits exceed Unicode.
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


@dataclass(slots=True)
class SelectorMatch:
    """An element matched by a selector. Positions index the page's text and tag tokens."""

    role: str
    attributes: dict[str, str]
    pieces: list[str]
    parent: int
    start: int
    end: int

    def text(self, exclude: Iterable[SelectorMatch] = ()) -> str:
        """Return the inner text, omitting ``exclude`` (non-overlapping, in document order)."""
        fragments, cursor = [], self.start
        for excluded in exclude:
            if self.start <= excluded.start < self.end:
                fragments += self.pieces[cursor + 1 : excluded.start : 2]
                cursor = excluded.end
        fragments += self.pieces[cursor + 1 : self.end : 2]
        text = "".join(fragments)
        return ("".join(map(_unescape_html, fragments)) if "&" in text else text).strip(
            WHITE_SPACE
        )

    def attribute(self, name: str) -> str | None:
        value = self.attributes.get(name)
        return value and _unescape_html(value)


def _read_tag(tag: str) -> tuple[str, dict[str, str], str | None]:
    """Parse a start tag into name, raw attributes and end tag (None if void or self-closing)."""
    name_match = _TAG_NAME.match(tag)
    name = name_match[0].lower()
    attributes = {"class": ""}
    unquoted = ""
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        tag, name_match.end()
    ):
        attributes[key.lower()] = double_quoted or single_quoted or unquoted
    is_empty = name in _VOID_TAGS or (tag[-1] == "/" and not unquoted.endswith("/"))
    return name, attributes, None if is_empty else f"/{name}"


class SelectorMatcher:
    """Finds elements matching any of the named selectors, in document order.

    Partial selector matches from a card's unclosed elements do not carry into nested cards.
    """

    def __init__(self, selectors: Mapping[str, str]):
        self._roles = {
            tuple(tuple(step.split(".")) for step in selector.split()): role
            for role, selector in selectors.items()
        }
        self._paths = {path[: n + 1] for path in self._roles for n in range(len(path))}
        # Pages come from templates, so most tags and nesting states are cache hits.
        self._read_tag = lru_cache(4096)(_read_tag)
        self._enter = lru_cache(4096)(self._enter)

    def _enter(
        self, prefixes: frozenset, name: str, classes: str
    ) -> tuple[frozenset, list[str]]:
        """Return the selector prefixes active inside an element and the roles it fully matches."""
        steps = [(name,), *((name, token) for token in _unescape_html(classes).split())]
        matched = self._paths.intersection(
            (*path, step) for path in prefixes for step in steps
        )
        return prefixes | matched, sorted(
            self._roles[path] for path in matched & self._roles.keys()
        )

    def find(self, html: str) -> list[SelectorMatch]:
        tokens = _MARKUP.split(html)
        read_tag = self._read_tag
        enter = self._enter
        all_matches = []
        open_elements = []
        open_counts = defaultdict(int)
        prefixes, parent, page_end = _OUTSIDE, 0, len(tokens)
        outer_card, outer_prefixes = None, _OUTSIDE
        for position in range(1, page_end, 2):
            tag = tokens[position]
            if tag is None:
                continue
            if tag[0] == "/":
                end_tag = tag if tag in open_counts else _TAG_NAME.match(tag)[0].lower()
                closed_tag = None
                while closed_tag != end_tag and open_counts[end_tag]:
                    closed_tag, prefixes, parent, matches = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    for match in matches:
                        match.end = position
                continue
            name, attributes, end_tag = read_tag(tag)
            inner_prefixes, roles = enter(prefixes, name, attributes["class"])
            matches = ()
            if roles:
                end = page_end if end_tag else position
                matches = [
                    SelectorMatch(role, attributes, tokens, parent, position, end)
                    for role in roles
                ]
                all_matches += matches
                if "card" in roles and matches[0].attribute(_CARD_ID):
                    if not outer_card or outer_card.end < position:
                        outer_card, outer_prefixes = matches[0], prefixes
                    inner_prefixes, _ = enter(outer_prefixes, name, attributes["class"])
            if end_tag:
                open_elements.append((end_tag, prefixes, parent, matches))
                open_counts[end_tag] += 1
                prefixes, parent = inner_prefixes, position
        return all_matches


@dataclass(slots=True)
class _Card:
    """A card's element, its own first match for each field, and its directly nested cards."""

    element: SelectorMatch
    fields: dict[str, SelectorMatch]
    inner_cards: list[SelectorMatch]

    def values(self) -> dict[str, str | None]:
        record = {"listing_id": self.element.attribute(_CARD_ID)}
        for role, match in self.fields.items():
            attribute = _CARD_ATTRIBUTES.get(role)
            record[role] = (
                match.attribute(attribute)
                if attribute
                else match.text(self.inner_cards)
            )
        return record


def read_cards(matches: list[SelectorMatch]) -> list[dict[str, str | None]]:
    """Extract a search page's cards in order, using each card's first match per field.

    An unclosed card contains the cards that follow it. Elements and text belong to the innermost
    enclosing card, so even an unclosed field never includes another card's content.
    """
    cards, card_stack = [], []
    for match in matches:
        while card_stack and card_stack[-1].element.end < match.start:
            card_stack.pop()
        if match.role != "card":
            if card_stack:
                card_stack[-1].fields.setdefault(match.role, match)
        elif match.attribute(_CARD_ID):
            if card_stack:
                card_stack[-1].inner_cards.append(match)
            cards.append(_Card(match, {}, []))
            card_stack.append(cards[-1])
    return [card.values() for card in cards]


def read_detail(matches: list[SelectorMatch]) -> dict[str, str | bool | None]:
    """Extract raw detail page fields. Labels take their next sibling value; later labels win."""
    record = {"unlisted": False}
    next_value_by_parent = {}
    for match in reversed(matches):
        if match.role == "value":
            next_value_by_parent[match.parent] = match
        elif match.role == "label":
            label = match.text().lower()
            value = next_value_by_parent.get(match.parent)
            if label == "vin":
                record.setdefault("vin", value and value.text())
            elif label == "mileage" and value:
                record.setdefault("mileage_text", value.text())
        elif match.role == "notice":
            record["unlisted"] |= "open" in match.attributes
        else:
            record[match.role] = match.text()
    return record

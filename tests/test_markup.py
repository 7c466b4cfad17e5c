"""Tests for parsing individual HTML pages. The malformed markup in this file is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.functions import markup
from tests import plain_crawl


def cards(html):
    return markup.read_cards(markup.SelectorMatcher(markup.CARD_SELECTORS).find(html))


def detail(html):
    return markup.read_detail(
        markup.SelectorMatcher(markup.DETAIL_SELECTORS).find(html)
    )


def card(inner_html, listing_id="a"):
    return (
        f'<div class="vehicle-card" data-listing-id="{listing_id}">{inner_html}</div>'
    )


@pytest.mark.parametrize(
    "html, ids",
    [
        ("<DIV DATA-LISTING-ID=a CLASS=vehicle-card>", ["a"]),
        ("<div x='>' class = 'b\tvehicle-card' data-listing-id=' a&amp;b'>", [" a&b"]),
        ("<div class=vehicle-card data-listing-id=a/>", ["a/"]),
        (card("") + card(""), ["a", "a"]),
        ("1 < 2 <3 </ 4>" + card(""), ["a"]),
        ("<script>a<b</SCRIPT >" + card(""), ["a"]),
        ("<scripted>" + card(""), ["a"]),
        ("<!-->" + card("") + "<!-- -->", ["a"]),
        ('<div class="Vehicle-Card" data-listing-id="a">', []),
        ('<div class="vehicle-card-main" data-listing-id="a">', []),
        ('<section class="vehicle-card" data-listing-id="a">', []),
        ('<div.vehicle-card data-listing-id="a">', []),
        (card("", listing_id=""), []),
        (f"<!-- {card('')} -->", []),
        (f"<!-- never closed {card('')}", []),
        (f"<script>'{card('')}'</script><style>{card('')}</style>", []),
        (f"<p title='{card('')}'>", []),
        ('<div class="vehicle-card" data-listing-id="cut off', []),
        ('<div class="vehicle-card" data-listing-id="a" note="cut>', []),
        ("", []),
    ],
)
def test_identifies_card_elements(html, ids):
    assert [record["listing_id"] for record in cards(html)] == ids


@pytest.mark.parametrize(
    "inside, title",
    [
        ('<h2 class="title">\xa0 A  <b>&amp;</b><!-- x --> B&nbsp;</h2>', "A  & B"),
        ('<h2 class="title"></h2><h2 class="title">second</h2>', ""),
        ('<h2 class="title">A<script>b</script><br>C</i></h2>D', "AC"),
        ('<p><h2 class="title">ends with its parent</p>after', "ends with its parent"),
        ('<h2 class="title"/>after', ""),
        ('<h2 class="title">&am<b></b>p;</h2>', "&amp;"),
        (
            f'<h2 class="title">&#{"0" * 5000}65;&#{"9" * 5000};</h2>',
            "A\N{REPLACEMENT CHARACTER}",
        ),
        ("<h2>no class</h2>", None),
    ],
    ids=range(8),
)
def test_extracts_field_text(inside, title):
    assert cards(card(inside))[0].get("title") == title


def test_fields_do_not_leak_between_cards():
    title = '<h2 class="title">B</h2>'
    sibling_html = card("") + title + card(title, "b")
    unclosed_html = card("").removesuffix("</div>") + card(title, "b")
    for html in (sibling_html, unclosed_html):
        assert cards(html) == [{"listing_id": "a"}, {"listing_id": "b", "title": "B"}]


UNCLOSED_FIELD_TAGS = {
    "title": '<h2 class="title">',
    "dealer": '<div class="dealer-name"><strong>',
    "location": '<div class="miles-from">',
    "price_text": '<span class="primary-price">',
    "msrp_text": '<span class="secondary-price">',
}


@pytest.mark.parametrize(
    "field, opening", UNCLOSED_FIELD_TAGS.items(), ids=UNCLOSED_FIELD_TAGS
)
def test_unclosed_field_excludes_text_from_other_cards(field, opening):
    def make_open_card(listing_id, text):
        return card(opening + text, listing_id).removesuffix("</div>")

    nested_html = (
        make_open_card("a", "100")
        + make_open_card("b", "200")
        + make_open_card("c", "300")
    )
    assert [record[field] for record in cards(nested_html)] == ["100", "200", "300"]
    interleaved_html = (
        make_open_card("a", "1")
        + card("x", "b")
        + "2"
        + card(card("y", "d"), "c")
        + "3"
    )
    assert [record.get(field) for record in cards(interleaved_html)] == [
        "123",
        None,
        None,
        None,
    ]


def test_badge_after_unclosed_dealer_div_is_not_parsed_as_dealer():
    dealer_tag = '<div class="dealer-name">'
    badge = "<strong>Great deal</strong>"
    inner_html = card(badge, "b") + card(
        f"{badge}{dealer_tag}<strong>Own</strong></div>", "c"
    )
    records = cards(card(f"{dealer_tag}{inner_html}<strong>Outer</strong>"))
    assert [record.get("dealer") for record in records] == ["Outer", None, "Own"]
    wrapped_cards = cards(
        dealer_tag + card("<strong>A</strong>" + card("<strong>B</strong>", "b"))
    )
    assert [record["dealer"] for record in wrapped_cards] == ["A", "B"]


def test_card_div_without_id_is_treated_as_ordinary_element():
    assert cards(card(f'<h2 class="title">A{card("B", "")}C'))[0]["title"] == "ABC"


@pytest.mark.parametrize("end", ["", "</div>"], ids=["nested", "side by side"])
def test_parses_cards_inside_unclosed_fields_in_linear_time(end):
    open_card = card('<h2 class="title">T<span class="primary-price">$1').removesuffix(
        "</div>"
    )
    start_time = time.process_time()
    records = cards(open_card + (open_card + end) * 50_000)
    assert time.process_time() - start_time < 5
    assert records == [{"listing_id": "a", "title": "T$1", "price_text": "$1"}] * 50_001


def test_repeated_label_uses_last_value_unless_mileage_is_missing():
    page = detail(
        "<dl><dt>VIN</dt><dd>A</dd><dt>Mileage</dt><p></p><dd>5 mi.</dd></dl>"
        "<dl><dt>vin</dt><dt>MILEAGE</dt></dl><dd>no sibling</dd>"
    )
    assert (page["vin"], page["mileage_text"]) == (None, "5 mi.")


@pytest.mark.parametrize(
    "attributes, unlisted",
    [
        ("open", True),
        ('OPEN="false"', True),
        ("data-open", False),
        ('title="open"', False),
    ],
)
def test_ad_is_unlisted_only_if_notification_has_open_attribute(attributes, unlisted):
    notification = f'<spark-notification class="unlisted-notification" {attributes}>'
    assert detail(notification)["unlisted"] is unlisted


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<p><strong>", "</x>", "<"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    assert cards(piece * 100_000) == []
    assert time.process_time() - start_time < 5


HTML_FRAGMENTS = [
    *('<div class="a">', "<DIV class='b a'>", "<div class=b>", "<div class='a'/>"),
    *("<div>", "</div>", "</DIV >"),
    *(
        "<strong>",
        "</strong>",
        "<p>",
        "</p>",
        "<br>",
        "<img src=x>",
        "<!-- <div class='a'> -->",
    ),
    *("<script><strong></script>", "text", " ", "&amp;", "&nbsp;"),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_single_pass_selection_matches_dom_parser(html):
    selectors = ["div.a", "strong", "div.a strong", "div.a div.b strong", "div.a div.a"]
    matches = markup.SelectorMatcher(
        {selector: selector for selector in selectors}
    ).find(html)
    root = plain_crawl.parse_html(html)
    for selector in selectors:
        expected = [element.raw_text().strip() for element in root.select(selector)]
        assert [match.text() for match in matches if match.role == selector] == expected


CARD_FRAGMENTS = [
    *(card("", listing_id).removesuffix("</div>") for listing_id in ("a", "b", "")),
    *UNCLOSED_FIELD_TAGS.values(),
    *(
        '<div class="dealer-name">',
        "<strong>",
        "</div>",
        "</span>",
        "</h2>",
        "x",
        " y",
        "&amp;",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(CARD_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_misnested_card_extraction_matches_dom_parser(html):
    divs = plain_crawl.parse_html(html).select("div")
    expected = [
        [div.field(markup.CARD_SELECTORS[field]) for field in UNCLOSED_FIELD_TAGS]
        for div in divs
        if div.innermost_card() is div
    ]
    assert [
        [record.get(field) for field in UNCLOSED_FIELD_TAGS] for record in cards(html)
    ] == expected

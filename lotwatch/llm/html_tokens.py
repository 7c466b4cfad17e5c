"""Tokenize HTML into a balanced stream of block tags and text blocks.

Inline markup is flattened into the surrounding text so it cannot cause mismatches between pages.
Scripts, styles, comments and similar content produce no tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

# Roles inferred from an element's markup. FURNITURE is boilerplate by tag or ARIA role. A class or
# id can only name it as boilerplate (NAMED, "comment-list") or hint at it (HINTED, "comments-open").
PLAIN = ""
ARTICLE = "article"
FURNITURE = "furniture"
NAMED = "named"
HINTED = "hinted"

# Placeholder in an element's names for an id containing a number, which is unique to that element.
SERIAL_ID = "#"

# Flow elements contain body text; layout elements only arrange other blocks.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address caption summary hgroup".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form menu dialog center details fieldset "
    "table thead tbody tfoot tr td th".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "script style title textarea noscript template iframe svg select object".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button label".split())
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | {"form", "header", "article", "main"}
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)
# Class or id keywords that indicate adverts or other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup related replies reply "
    "share sharing sidebar signup social subscribe toolbar widget".split()
)
# Keywords that indicate content, and neutral ones that only describe position or structure.
_CONTENT_WORDS = frozenset(
    "article body content entry main page post story text".split()
)
_NEUTRAL_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block bottom box buttons container form header icons inline inner item left "
    "links list media outer panel posts primary reader right section site slot stories thread top "
    "unit user wrap wrapper".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(_SKIPPED_TAGS)})(?=[\s/>])[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as "tag-social" or "has-sidebar" do not describe the element itself.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:category|tag|has|with|no)[-_]\S+")
# Python rejects integer strings with thousands of digits; eight already exceed every code point.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|itemprop|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class OpenToken(NamedTuple):
    """A block's start tag. ``names`` holds its classes and id, with serial numbers removed."""

    tag: str
    names: str
    role: str


class TextToken(NamedTuple):
    """A decoded, whitespace-normalised text block and the number of characters inside links."""

    text: str
    link_chars: int


CLOSE_TOKEN = None

Token = OpenToken | TextToken | None


def tokens(html: str) -> list[Token]:
    """Tokenize HTML, pairing each ``OpenToken`` with a ``CLOSE_TOKEN`` even in malformed markup."""
    tokenizer = _Tokenizer()
    parts = iter(_MARKUP.split(html))
    for text, _, closing, tag, attributes in zip_longest(
        *[parts] * (1 + _MARKUP.groups)
    ):
        if text:
            tokenizer.text(text)
        if closing:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.close_down_to(0)
    return tokenizer.tokens


class _Tokenizer:
    def __init__(self):
        self.tokens: list[Token] = []
        self.blocks: list[str] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        # The inline tag whose text is being suppressed, and that tag's nesting depth.
        self.muted_tag, self.muted = "", 0

    def text(self, raw: str) -> None:
        if not self.muted:
            sanitised = _OVERLONG_CHAR_REF.sub(r"&#\1", raw) if "&#" in raw else raw
            self.pieces.append(unescape(sanitised))
            self.link_chars += self.in_link and len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            depth = len(self.blocks)
            while depth and (
                self.blocks[depth - 1] == "p" or self.blocks[depth - 1] in tags_to_close
            ):
                depth -= 1
            self.close_down_to(depth)
            in_article = bool(self.depths["article"] or self.depths["main"])
            self.tokens.append(_build_open_token(tag, attributes, in_article))
            self.depths[tag].append(depth)
            self.blocks.append(tag)
        elif tag in ("br", "hr"):
            self._end_text()
        elif (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        elif self.muted:
            self.muted += tag == self.muted_tag
        elif self._is_aside(_build_open_token(tag, attributes, True)):
            self.muted_tag, self.muted = tag, not self.depths["pre"]
        elif tag == "a":
            self.in_link = True

    def end(self, tag: str) -> None:
        if self.depths.get(tag):
            self.close_down_to(self.depths[tag][-1])
        elif tag in ("p", "br"):
            self._end_text()
        elif self.muted:
            self.muted -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False

    def close_down_to(self, depth: int) -> None:
        self._end_text()
        while len(self.blocks) > depth:
            self.muted, self.in_link = 0, False
            self.depths[self.blocks.pop()].pop()
            self.tokens.append(CLOSE_TOKEN)

    def _is_aside(self, token: OpenToken) -> bool:
        """Return whether to drop an inline element. In body text, only advert names count."""
        if token.role == NAMED and self.blocks and self.blocks[-1] in FLOW_TAGS:
            return not _ADVERT_WORDS.isdisjoint(_words(token.names))
        return token.role in (FURNITURE, NAMED)

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.tokens.append(TextToken(text, min(self.link_chars, len(text))))
            self.pieces, self.link_chars = [], 0


def _build_open_token(tag: str, attributes: str, in_article: bool) -> OpenToken:
    if tag not in _SEMANTIC_TAGS and not (
        attributes and _RELEVANT_ATTRIBUTE.search(attributes)
    ):
        return OpenToken(tag, "", PLAIN)
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    element_id = "" if tag in HEADING_TAGS else values.get("id", "")
    classes = _IGNORED_NAME_PATTERN.sub("", values.get("class", "")).split()
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    role = NAMED if tag == "form" else _infer_role_from_names([*classes, element_id])
    if hidden or tag in _BOILERPLATE_TAGS or values.get("role") in _BOILERPLATE_ROLES:
        role = FURNITURE
    elif not in_article and {"header", "site-header"} & {tag, element_id, *classes}:
        role = FURNITURE
    elif {tag, values.get("role"), values.get("itemprop")} & {
        "article",
        "main",
        "articlebody",
    }:
        role = NAMED if role == NAMED else ARTICLE
    names = " ".join(
        [*classes, SERIAL_ID if re.search(r"\d", element_id) else element_id]
    )
    return OpenToken(
        tag, ".".join(sorted(re.sub(r"[-_]\d+\b|\d{3,}\b", "", names).split())), role
    )


def _words(name: str) -> set[str]:
    return set(re.findall("[a-z]+", name))


def _infer_role_from_names(names: list[str]) -> str:
    """Return NAMED if a name indicates an advert or only boilerplate and none indicates content."""
    word_sets = list(filter(None, map(_words, names)))
    flagged = [words for words in word_sets if words & _BOILERPLATE_WORDS]
    is_named = any(
        w & _ADVERT_WORDS or w - _BOILERPLATE_WORDS <= _NEUTRAL_WORDS for w in flagged
    )
    if is_named and not any(words <= _CONTENT_WORDS for words in word_sets):
        return NAMED
    return HINTED if flagged else PLAIN

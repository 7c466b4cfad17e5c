"""Identify which text slots of a page belong to the article, using the page's wrapper.

The wrapper records each slot's average text length, whether it is mostly links, and whether it
varies across pages. A slot's *weight* is its average amount of variable prose, and the article
is the element that contains the title and the associated weight. A class name can mark an
element as boilerplate, but never excludes the article body itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import dropwhile, pairwise, takewhile
from operator import attrgetter

from lotwatch.llm import wrappers
from lotwatch.llm.html_tokens import (
    ARTICLE,
    FLOW_TAGS,
    HEADING_TAGS,
    HINTED,
    LAYOUT_TAGS,
    NAMED,
    PLAIN,
    SERIAL_ID,
)
from lotwatch.llm.wrappers import TEXT, Term, is_furniture

_MAIN_CONTENT_SHARE = 0.6
_CAPTION_CHARS = 50
_TITLE_RANKS, _UNTITLED = {"h1": 1, "h2": 2}, 3
_LIST_TAGS = ("ul", "ol")
_SECTION_TAGS = ("div", "section")
_CONTAINER_TAGS = ("form", "article")
_TABLE_TAGS = ("table", "tbody", "tr")
# Like headings, these label adjacent content, so their text may be identical in every article.
_LABEL_TAGS = ("dt", "th", "td", "tr", "thead", "caption", "summary")

_get_weight = attrgetter("weight")


@dataclass(eq=False, repr=False, slots=True)
class _ContentNode:
    """A page term with wrapper statistics aggregated over its remaining candidate children.

    ``rank`` is the rank of its best variable heading. ``has_paragraph`` means there is weight
    outside headings, and ``is_running`` that this text is in paragraphs or lists. ``marked`` is
    the element in its subtree that is explicitly marked up as the article.
    """

    term: Term
    parts: list[_ContentNode] = field(default_factory=list)
    weight: float = 0
    rank: int = _UNTITLED
    has_paragraph: bool = False
    is_running: bool = False
    is_caption: bool = True
    is_heading: bool = False
    is_template: bool = False
    holds_main: bool = False
    marked: _ContentNode | None = None

    @property
    def tag(self) -> str:
        return self.term.tag

    @property
    def is_complete(self) -> bool:
        return self.rank < _UNTITLED and self.has_paragraph

    def walk(self) -> Iterator[_ContentNode]:
        stack = [self]
        while stack:
            yield (box := stack.pop())
            stack += reversed(box.parts)


def select_article_slots(page: Term, wrapper: Term) -> list[bool]:
    """Return an article mask over the ``slots`` of a page, or of all pages with the same structure.

    A slot is static if its text is identical on all of the wrapper's pages, or if each of its texts
    recurs under different headings, as in a multilingual template. Static slots count as template
    text, unless no article-like content varies, in which case the pages are duplicates.
    """
    matches = _match_wrapper_terms(page, wrapper)
    known = [
        (term, stats)
        for term, stats in matches.items()
        if stats.pages > 1 and _has_known_texts(stats, term)
    ]
    site_wide = {
        t
        for t, stats in known
        if len(stats.texts) == 1 and stats.pages >= wrapper.pages
    }
    static_slots = site_wide | {
        t for t, stats in known if all(heading is None for _, heading in stats.texts)
    }

    article = _PageAnalysis(matches, static_slots, site_wide).article(page)
    if static_slots and not article.is_complete:
        standalone = _PageAnalysis(matches, set(), set()).article(page)
        if _is_duplicated_article(standalone, article, static_slots):
            article = standalone
    article_slots = set(_iter_article_slots(article))
    return [slot in article_slots for slot in wrappers.slots(page)]


def _has_known_texts(wrapper_term: Term, slot: Term) -> bool:
    """Return whether each of a slot's text digests is in the wrapper's sample or beyond its range."""
    digests = dict(wrapper_term.texts)
    cutoff = max(digests) if len(digests) == wrappers.SAMPLED_TEXTS else math.inf
    return slot.tag == TEXT and all(
        digest in digests or digest > cutoff for digest, _ in slot.texts
    )


def _match_wrapper_terms(page: Term, wrapper: Term) -> dict[Term, Term]:
    """Map each page term to its aligned wrapper term. Unmatched terms map to themselves."""
    matches = {page: wrapper}
    for term in page.walk(is_furniture):
        wrapper_children = matches[term].parts
        for i, j in wrappers.align(wrapper_children, term.parts):
            if j is not None:
                matches[term.parts[j]] = (
                    term.parts[j] if i is None else wrapper_children[i]
                )
    return matches


@dataclass(frozen=True)
class _PageAnalysis:
    """Article detection given the static slots (``fixed``) and their site-wide subset (``everywhere``)."""

    usual: dict[Term, Term]
    fixed: set[Term]
    everywhere: set[Term]

    def article(self, page: Term) -> _ContentNode:
        false_positives: set[Term] = set()

        def is_boilerplate(term: Term) -> bool:
            return (
                is_furniture(term) or term.role == NAMED and term not in false_positives
            )

        full_tree = self._weighed(page, is_furniture)
        pruned_tree = self._weighed(page, is_boilerplate)
        false_positives.update(
            _find_boilerplate_named_containers(full_tree, pruned_tree),
            _find_topic_named_sections(full_tree),
        )
        root = self._weighed(page, is_boilerplate) if false_positives else pruned_tree
        article = root.marked or root
        if 4 * article.weight < root.weight and root.rank < article.rank:
            # The element marked as an article is only a teaser or a comment.
            article = root
        if article.tag == "article":
            # HTML represents comments on an article as nested <article> elements.
            outer_only = self._weighed(
                article.term, lambda term: is_boilerplate(term) or term.tag == "article"
            )
            article = outer_only if outer_only.is_complete else article
        else:
            article = _find_main_content(article)
        return _attach_title(_remove_comments(article), root)

    def _weighed(self, root: Term, should_skip: Callable[[Term], bool]) -> _ContentNode:
        boxes = {}
        for term in reversed(root.walk(should_skip)):
            children = [boxes.pop(child) for child in term.parts if child in boxes]
            boxes[term] = (
                self._place(term)
                if term.tag == TEXT
                else _build_element_node(term, children)
            )
        return boxes[root]

    def _place(self, term: Term) -> _ContentNode:
        stats = self.usual[term]
        is_prose = term not in self.fixed and not stats.is_mostly_links
        return _ContentNode(
            term,
            weight=is_prose * (stats.chars - stats.link_chars) / stats.pages,
            has_paragraph=is_prose,
            is_caption=stats.chars < _CAPTION_CHARS * stats.count,
            is_template=term in self.everywhere,
        )


def _build_element_node(term: Term, candidates: list[_ContentNode]) -> _ContentNode:
    total_weight = sum(map(_get_weight, candidates))

    def is_content(child: _ContentNode) -> bool:
        is_prose = (
            child.is_running
            or child.rank == 1
            or child.weight > _MAIN_CONTENT_SHARE * total_weight
        )
        return is_prose and not _contains_records(child)

    children = [
        child for child in candidates if child.term.role != HINTED or is_content(child)
    ]
    box = _ContentNode(term, children, sum(map(_get_weight, children)))
    tag_rank = _TITLE_RANKS.get(term.tag, _UNTITLED) if box.weight else _UNTITLED
    box.rank = min([tag_rank, *(child.rank for child in children)])
    box.has_paragraph = term.tag not in HEADING_TAGS and any(
        child.has_paragraph for child in children
    )
    box.is_running = box.has_paragraph and (
        term.tag in FLOW_TAGS or any(c.is_running for c in children)
    )
    box.is_caption = all(child.is_caption for child in children)
    box.is_heading = term.tag in HEADING_TAGS or [
        child.is_heading for child in children
    ] == [True]
    box.is_template = all(child.is_template for child in children)
    box.holds_main = term.tag == "main" or any(child.holds_main for child in children)
    box.marked = _find_marked_article(box)
    return box


def _find_marked_article(box: _ContentNode) -> _ContentNode | None:
    """Find the marked article, preferring inner articles, and titled ones over longer teasers."""
    candidates = (child.marked for child in box.parts if child.marked)
    inner = max(
        candidates, key=lambda c: (c.is_complete, -c.rank, c.weight), default=None
    )
    if box.term.role != ARTICLE and box.tag not in ("article", "main"):
        return inner
    wraps_article = inner and inner.tag == "article" and box.tag != "article"
    has_title = wraps_article and inner.is_complete and inner.rank == box.rank
    return (
        inner if has_title or wraps_article and 3 * inner.weight >= box.weight else box
    )


def _find_boilerplate_named_containers(
    full_tree: _ContentNode, pruned_tree: _ContentNode
) -> Iterator[Term]:
    """Yield elements with boilerplate names that contain the article missing from ``pruned_tree``."""

    def may_contain_article(child: _ContentNode) -> bool:
        is_titled = child.is_complete and child.rank == full_tree.rank
        return (
            child.holds_main
            or is_titled
            or child.weight > _MAIN_CONTENT_SHARE * full_tree.weight
        )

    def outranks_pruned_tree(child: _ContentNode) -> bool:
        if child.weight <= pruned_tree.weight or _contains_records(child):
            return False
        if not pruned_tree.is_running or pruned_tree.is_caption:
            is_expected_body = lacks_body and is_near_title
            return (
                child.is_complete
                or child.is_running
                and (is_expected_body or child.tag in _CONTAINER_TAGS)
            )
        has_best_title = not pruned_tree.is_complete or child.rank < pruned_tree.rank
        is_dominant = (
            child.rank == 1
            or child.tag in _CONTAINER_TAGS
            or child.weight > 3 * pruned_tree.weight
        )
        return child.is_complete and has_best_title and is_dominant

    lacks_body = pruned_tree.rank < _UNTITLED and not pruned_tree.has_paragraph
    box, is_near_title = full_tree, pruned_tree.marked is None
    while candidates := list(filter(may_contain_article, box.parts)):
        box = max(candidates, key=attrgetter("holds_main", "is_complete", "weight"))
        is_near_title = is_near_title or box.term is pruned_tree.marked.term
        if box.term.role == NAMED:
            if not box.holds_main and not outranks_pruned_tree(box):
                return
            yield box.term


def _find_topic_named_sections(full_tree: _ContentNode) -> Iterator[Term]:
    """Yield sections named after their topic: a heading and prose, followed by more body text."""
    for box in full_tree.walk():
        prose_by_term = {child.term: child for child in box.parts if child.is_running}
        for term, successors in _iter_parts_with_successors(box.term):
            if (
                term.tag == "section"
                and term in prose_by_term
                and prose_by_term[term].parts[0].is_heading
            ):
                next_prose = (
                    other
                    for other in successors
                    if other in prose_by_term and other.role == PLAIN
                )
                text_continues = any(
                    other.tag in ("p", "section") for other in next_prose
                )
                if text_continues and not _contains_records(prose_by_term[term]):
                    yield term


def _iter_parts_with_successors(element: Term) -> Iterator[tuple[Term, list[Term]]]:
    """Yield an element's children in reverse order, each with its possible successors."""
    loop_starts_by_end = {last: [element.parts[first]] for first, last in element.loops}
    for i in reversed(range(len(element.parts))):
        yield element.parts[i], element.parts[i + 1 : i + 2] + loop_starts_by_end.get(
            i, []
        )


def _find_main_content(box: _ContentNode) -> _ContentNode:
    """Descend into the node with most of the prose, stopping before a title or text is lost."""
    while box.parts:
        best_child = max(box.parts, key=_get_weight)
        has_direct_text = any(child.tag == "p" and child.weight for child in box.parts)
        titled = [child for child in box.parts if child.rank == box.rank < _UNTITLED]
        if box.rank > 1 and (has_direct_text or len(titled) > 1):
            # These are section headings.
            titled = [child for child in titled if child.tag in HEADING_TAGS]
        containers = takewhile(lambda child: child.tag in LAYOUT_TAGS, titled)
        candidates = [
            c for c in box.parts if c.term.role != HINTED and not _contains_records(c)
        ]
        min_weight = sum(map(_get_weight, candidates)) / 4
        if body := next(
            (c for c in containers if c.has_paragraph and c.weight >= min_weight), None
        ):
            if _is_lead_only(body, candidates):
                break
            best_child = body
        elif titled or best_child.weight < _MAIN_CONTENT_SHARE * box.weight:
            break
        if best_child.tag not in LAYOUT_TAGS or has_direct_text and not titled:
            break
        box = best_child
    return box


def _is_lead_only(titled: _ContentNode, candidates: list[_ContentNode]) -> bool:
    """Return whether a title and a single paragraph directly precede a node with more prose."""
    successors = (after for before, after in pairwise(candidates) if before is titled)
    bodies = (
        box for box in successors if box.is_running and not box.parts[0].is_heading
    )
    return not titled.term.loops and any(box.weight > titled.weight for box in bodies)


def _attach_title(article: _ContentNode, page: _ContentNode) -> _ContentNode:
    """Prepend the nearest preceding variable ``h1`` to an article that has none."""
    preceding = takewhile(lambda box: box.term is not article.term, page.walk())
    titles = [box for box in preceding if box.tag == "h1" and box.weight]
    if article.rank == 1 or not titles:
        return article
    return replace(article, parts=[titles[-1], *article.parts], rank=1)


def _remove_comments(article: _ContentNode) -> _ContentNode:
    """Remove the comment records that follow the last prose, along with their heading.

    Records in a body-text list, or anywhere in a marked article, may be steps or an
    interview, so those are removed only if each has its own ID.
    """
    children = list(article.parts)
    terms = article.term.parts
    repeated = {terms[first] for first, last in article.term.loops if first == last}
    first_prose = next(
        (i for i, child in enumerate(children) if child.has_paragraph), len(children)
    )
    expects_heading = False
    for i in range(len(children) - 1, first_prose, -1):
        child = children[i]
        is_bare_record = _is_record(child) and (
            _has_serial_id(child) or child.term in repeated
        )
        records = [child] if is_bare_record else _find_records(child)
        is_separate_section = article.tag != "article" and child.tag in _SECTION_TAGS
        is_comments = bool(records) and (
            is_separate_section or all(map(_has_serial_id, records))
        )
        if is_comments or expects_heading and child.is_heading:
            del children[i]
        elif child.weight:
            break
        expects_heading = is_comments and (is_bare_record or child.tag in _LIST_TAGS)
    return replace(article, parts=children)


def _contains_records(box: _ContentNode) -> bool:
    return bool(_find_records(box))


def _find_records(box: _ContentNode) -> list[_ContentNode]:
    """Return all records in a node or its lists, provided it contains no other prose."""
    item_groups = (
        child.parts if child.tag in _LIST_TAGS else [child] for child in box.parts
    )
    prose = [item for items in item_groups for item in items if item.has_paragraph]
    records = list(filter(_is_record, prose))
    if len(records) == 1 and not box.term.loops and not _has_serial_id(records[0]):
        # Without repetition, this may be an article body that starts with a short paragraph.
        records = [record for record in records if record.parts[0].tag != "p"]
    return records if all(_is_record(item) or item.is_caption for item in prose) else []


def _is_record(box: _ContentNode) -> bool:
    """Return whether a node contains a short field and a text, such as an author and a comment."""
    fields = [child for child in box.parts if child.tag not in _LIST_TAGS]
    if box.tag not in ("div", "li") or len(fields) < 2 or fields[0].is_heading:
        return False
    has_signature = (
        _has_serial_id(box) and fields[-1].is_caption and fields[-1].tag != "p"
    )
    return box.rank == _UNTITLED and (fields[0].is_caption or has_signature)


def _has_serial_id(box: _ContentNode) -> bool:
    return SERIAL_ID in box.term.names


def _is_duplicated_article(
    standalone: _ContentNode, variable: _ContentNode, static_slots: set[Term]
) -> bool:
    """Return whether the ``standalone`` extraction is a real article despite being mostly static."""
    boxes = list(standalone.walk())
    if (
        2 * sum(box.weight for box in boxes if box.term in static_slots)
        <= standalone.weight
    ):
        return False
    from_title = dropwhile(
        lambda box: _TITLE_RANKS.get(box.tag) != standalone.rank, boxes
    )
    slots_before_menu = takewhile(
        _get_weight, (box for box in from_title if box.tag == TEXT)
    )
    is_titled = any(not slot.is_caption for slot in slots_before_menu)
    has_little_variation = (
        variable.is_caption or 10 * variable.weight < standalone.weight
    )
    return standalone.tag == "article" or is_titled or has_little_variation


def _iter_article_slots(article: _ContentNode) -> Iterator[Term]:
    """Yield the article's text slots, excluding template text and menus."""
    stack = [article]
    while stack:
        box = stack.pop()
        if box.tag == TEXT:
            yield box.term
        elif (
            box.weight
            or box.tag in _SECTION_TAGS
            and not box.is_heading
            or box is article
        ):
            stack += _select_content_parts(box, article)
        else:
            stack += box.parts


def _select_content_parts(
    box: _ContentNode, article: _ContentNode
) -> list[_ContentNode]:
    """Return the children with variable prose, their associated links, and the labels of both."""
    selected = {}
    follows_prose = article.tag == "article" and box is not article
    for child in box.parts:
        is_list = (
            child.tag in _LIST_TAGS
            or article.tag == "article"
            and _is_headed_list(child)
        )
        is_text = (
            child.is_heading
            or child.tag in FLOW_TAGS
            or box.tag in FLOW_TAGS
            or box.tag in _TABLE_TAGS
        )
        if (
            child.weight
            or (follows_prose if is_list else is_text)
            and not child.is_template
        ):
            selected[child.term] = child
        follows_prose |= child.has_paragraph

    def is_label(child: _ContentNode) -> bool:
        is_site_title = article.rank == 1 and any(
            box.tag == "h1" for box in (child, *child.parts)
        )
        return child.tag in _LABEL_TAGS or child.is_heading and not is_site_title

    labels = {child.term: child for child in box.parts if is_label(child)}
    for term, successors in _iter_parts_with_successors(box.term):
        if term in labels and any(other in selected for other in successors):
            selected[term] = labels[term]
    return list(selected.values())


def _is_headed_list(box: _ContentNode) -> bool:
    tags = [child.tag for child in box.parts]
    return (
        len(tags) > 1
        and tags[0] in HEADING_TAGS
        and all(tag in _LIST_TAGS for tag in tags[1:])
    )

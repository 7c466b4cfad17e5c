"""Wrapper induction: infer union-free regular expressions for pages with the same host and layout.

Based on Crescenzi, Mecca and Merialdo (VLDB 2001). One page's token stream is the initial wrapper,
and each subsequent stream is aligned with it. Tags present on only one side become optional,
recurring tags become a repeated group, and text that varies becomes a slot. There is no
alternation: an arbitrary mix of headings and paragraphs is ``(h2? p?)+``.

Two wrappers align in the same way as a wrapper and a page, so pages can be merged in any number of
tasks and the partial results merged again. Traversal is iterative, so nesting depth is unlimited.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, fields
from itertools import groupby
from operator import attrgetter

from lotwatch.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    LAYOUT_TAGS,
    PLAIN,
    OpenToken,
    TextToken,
    tokens,
)

TEXT = "#text"

_MENU_LINK_SHARE = 0.7
SAMPLED_TEXTS = 6


@dataclass(eq=False, repr=False, slots=True)
class Term:
    """A wrapper tree node: either an element with its content expression, or a text slot.

    ``loops`` holds the index ranges of ``parts`` that repeat. ``pages`` is the number of pages the
    term occurred on, and ``count`` is the number of text blocks seen in a slot. ``texts`` is a
    bottom-k sample of the slot's distinct text digests, each paired with a digest of its page's
    headings, or None if the text has appeared with different headings. ``blocks`` holds the
    indices of the text blocks in this slot, and is maintained only for single-page wrappers.
    """

    tag: str
    names: str = ""
    role: str = PLAIN
    outline: str = ""
    optional: bool = False
    loops: list[list[int]] = field(default_factory=list)
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    texts: Sequence[Sequence[int | None]] = ()
    parts: list[Term] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def key(self) -> tuple[str, str, str, str]:
        return self.tag, self.role, self.names, self.outline

    @property
    def is_mostly_links(self) -> bool:
        return self.link_chars > _MENU_LINK_SHARE * self.chars

    def walk(self, should_skip: Callable[[Term], bool] | None = None) -> list[Term]:
        """Return this term and its descendants in pre-order, pruning ``should_skip`` subtrees."""
        visited, stack = [], [self]
        while stack:
            visited.append(term := stack.pop())
            stack += (
                [p for p in term.parts[::-1] if not should_skip(p)]
                if should_skip
                else term.parts[::-1]
            )
        return visited

    def __str__(self) -> str:
        """Render the expression, with #TEXT for variable text and #FIXED for constant text."""
        rendered = {}
        for term in reversed(self.walk()):
            children = [rendered.pop(part) for part in term.parts]
            for first, last in term.loops:
                children[first] = "(" + children[first]
                children[last] += ")+"
            open_tag = f"{term.tag}.{term.names}" if term.names else term.tag
            placeholder = "#FIXED" if len(term.texts) == 1 else "#TEXT"
            markup = (
                placeholder
                if term.tag == TEXT
                else f"<{open_tag}>{' '.join(children)}</{term.tag}>"
            )
            rendered[term] = markup + "?" * term.optional
        return rendered[self]


_get_serialised_fields = attrgetter(
    *(f.name for f in fields(Term) if f.name not in ("parts", "blocks"))
)

# Key functions for matching terms during alignment, from strictest to loosest.
_ALIGNMENT_KEYS = (
    lambda term: term.key,
    lambda term: (term.tag, term.role, term.names) if term.names else None,
    lambda term: (term.tag, term.role, term.outline),
    lambda term: (term.tag, term.role, *(part.key[:3] for part in term.parts[:1])),
    lambda term: (term.tag, term.role),
)

_Merges = list[tuple[Term, Term]]
_Pairing = tuple[int | None, int | None]


def is_furniture(term: Term) -> bool:
    return term.role == FURNITURE


def slots(page: Term) -> list[Term]:
    """Return the text slots that may contain article content, in document order."""
    return [term for term in page.walk(is_furniture) if term.tag == TEXT]


def dumps(wrapper: Term) -> bytes:
    terms = [
        (*_get_serialised_fields(term), len(term.parts)) for term in wrapper.walk()
    ]
    return zlib.compress(json.dumps(terms, separators=(",", ":")).encode())


def loads(data: bytes) -> Term:
    stack = []
    for *values, child_count in reversed(json.loads(zlib.decompress(data))):
        stack.append(Term(*values, [stack.pop() for _ in range(child_count)]))
    return stack.pop()


def page_expression(html: str) -> tuple[Term, list[str]]:
    """Parse a page and return its wrapper, with repeats collapsed, and its text blocks."""
    blocks, stack = [], [root := Term("body")]
    for token in tokens(html):
        if isinstance(token, TextToken):
            text, link_chars = token
            slot = Term(
                TEXT, chars=len(text), link_chars=link_chars, blocks=[len(blocks)]
            )
            stack[-1].parts.append(slot)
            blocks.append(text)
        elif isinstance(token, OpenToken):
            stack.append(Term(*token))
        elif (element := stack.pop()).parts:
            stack[-1].parts.append(_finalise_element(element))

    def hash_text(slot: Term) -> int:
        return zlib.crc32(
            "\n".join(sorted({blocks[index] for index in slot.blocks})).encode()
        )

    headings = (
        term
        for term in _finalise_element(root).walk(is_furniture)
        if term.tag in ("h1", "h2")
    )
    headings_digest = sum(hash_text(heading.parts[0]) for heading in headings)
    for term in root.walk():
        term.pages = 1
        if term.tag == TEXT:
            term.texts = [(hash_text(term), headings_digest)]
    return root, blocks


def shape_digest(page: Term) -> bytes:
    """Hash an expression's structure, ignoring text. Merging equal shapes is order-independent."""
    terms = page.walk()
    return _digest(
        [(*term.key, term.optional, term.loops, len(term.parts)) for term in terms]
    )


def layout_digest(page: Term) -> bytes:
    """Hash a page's top-level layout containers and the first-child path of each."""
    while (
        len(page.parts) == 1
        and page.parts[0].tag in LAYOUT_TAGS
        and page.parts[0].role != ARTICLE
    ):
        page = page.parts[0]

    def get_first_child_path(node: Term) -> list[str]:
        path = [node.names]
        while node.tag in LAYOUT_TAGS and node.role == PLAIN:
            path.append(node.tag)
            node = node.parts[0]
        return [*path, node.tag, node.role]

    container_paths = (
        get_first_child_path(part) for part in page.parts if part.tag in LAYOUT_TAGS
    )
    return _digest([path for path, _ in groupby(container_paths)])


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` to also match ``sample``. Both are mutated; use only the result."""
    _merge_all([(wrapper, sample)])
    return wrapper


def align(left_terms: Sequence[Term], right_terms: Sequence[Term]) -> list[_Pairing]:
    """Align two sequences and return ordered index pairs, with None for an unmatched side.

    The longest common subsequence on the strictest key is matched first, then the gaps are aligned
    on progressively looser keys. Runs in roughly O(n log n) time for any sequence lengths.
    """

    def align_ranges(left: range, right: range, level: int) -> Iterator[_Pairing]:
        if level == len(_ALIGNMENT_KEYS) or not left or not right:
            yield from [*((i, None) for i in left), *((None, j) for j in right)]
            return
        key_fn = _ALIGNMENT_KEYS[level]
        left_start = 0
        right_start = 0
        keys = [key_fn(left_terms[i]) for i in left], [
            key_fn(right_terms[j]) for j in right
        ]
        for i, j in _longest_common_subsequence(*keys):
            yield from align_ranges(left[left_start:i], right[right_start:j], level + 1)
            yield left[i], right[j]
            left_start, right_start = i + 1, j + 1
        yield from align_ranges(left[left_start:], right[right_start:], level + 1)

    return list(align_ranges(range(len(left_terms)), range(len(right_terms)), 0))


def _longest_common_subsequence(
    left_keys: list, right_keys: list
) -> list[tuple[int, int]]:
    """Return the index pairs of the longest common subsequence of two key lists.

    A key's n-th occurrence matches only its n-th occurrence in the other list; None never matches.
    """

    def number_occurrences(keys: list) -> Iterator[tuple[tuple, int]]:
        counts = Counter()
        for index, key in enumerate(keys):
            counts[key] += 1
            if key:
                yield (key, counts[key]), index

    left_indices = dict(number_occurrences(left_keys))
    tails = []
    predecessors = {}
    for key, j in number_occurrences(right_keys):
        if key in left_indices:
            length = bisect_left(tails, (left_indices[key],))
            predecessors[j] = tails[length - 1] if length else None
            tails[length : length + 1] = [(left_indices[key], j)]
    subsequence = tails[-1:]
    while subsequence and (previous := predecessors[subsequence[-1][1]]):
        subsequence.append(previous)
    return subsequence[::-1]


def _digest(values: list) -> bytes:
    return hashlib.blake2b(repr(values).encode(), digest_size=16).digest()


def _finalise_element(element: Term) -> Term:
    if element.tag in LAYOUT_TAGS:
        # Distinguish otherwise identical containers by hashing their children.
        child_signatures = {
            f"{p.tag}.{p.names}:{p.outline}:{p.is_mostly_links}" for p in element.parts
        }
        element.outline = f"{zlib.crc32(' '.join(sorted(child_signatures)).encode()):x}"
    if len(element.parts) > 1:
        _merge_all(_fold_repeats(element, []))
    return element


def _merge_all(merges: _Merges) -> None:
    """Apply the merges in order, depth-first."""
    stack = merges[::-1]
    while stack:
        stack += _merge(*stack.pop())[::-1]


def _merge(target: Term, source: Term) -> _Merges:
    """Merge ``source`` into ``target`` and return the pending merges for their children."""
    target.optional |= source.optional
    target.pages += source.pages
    if target.tag == TEXT:
        target.count += source.count
        target.chars += source.chars
        target.link_chars += source.link_chars
        if target.texts:
            target.texts = _merge_text_samples(dict(target.texts), source.texts)
        else:
            target.blocks += source.blocks
        return []

    same_keys = [term.key for term in target.parts] == [
        term.key for term in source.parts
    ]
    if same_keys and target.loops == source.loops:
        return list(zip(target.parts, source.parts))

    parts = []
    merges = []
    target_positions = {}
    source_positions = {}
    for pos, (i, j) in enumerate(align(target.parts, source.parts)):
        target_positions[i] = source_positions[j] = pos
        parts.append(source.parts[j] if i is None else target.parts[i])
        if i is None or j is None:
            parts[-1].optional = True
        else:
            merges.append((target.parts[i], source.parts[j]))
    loops = [
        [target_positions[first], target_positions[last]]
        for first, last in target.loops
    ]
    loops += [
        [source_positions[first], source_positions[last]]
        for first, last in source.loops
    ]
    target.parts = parts
    return merges + _fold_repeats(target, loops)


def _merge_text_samples(
    samples: dict[int, int | None], new_samples: Iterable[Sequence]
) -> list[tuple]:
    for digest, headings_digest in new_samples:
        samples[digest] = (
            headings_digest
            if samples.get(digest, headings_digest) == headings_digest
            else None
        )
    return sorted(samples.items())[:SAMPLED_TEXTS]


def _fold_repeats(term: Term, loops: list[list[int]]) -> _Merges:
    """Collapse spans of children with recurring keys into repeated groups; return pending merges."""
    keys = [part.key for part in term.parts]
    last_pos_by_key = {key: pos for pos, key in enumerate(keys)}
    span_ends = [last_pos_by_key[key] for key in keys]
    loops_by_start = {}
    for first, last in loops:
        span_ends[first] = max(span_ends[first], last)
        loops_by_start.setdefault(first, set()).add((first, last))

    parts, merges, term.loops, start = [], [], [], 0
    while start < len(keys):
        body, inner_loops, pos, end = {}, set(), start, start
        while pos <= end:
            part, end = term.parts[pos], max(end, span_ends[pos])
            if (first_occurrence := body.setdefault(keys[pos], part)) is not part:
                merges.append((first_occurrence, part))
            inner_loops.update(loops_by_start.get(pos, ()))
            pos += 1
        repeat_count = (pos - start) // len(body)
        if len(body) > 1 and (
            inner_loops - {(start, end)} or keys[start:pos] != list(body) * repeat_count
        ):
            for part in body.values():
                part.optional = True
        if inner_loops or len(body) < pos - start:
            term.loops.append([len(parts), len(parts) + len(body) - 1])
        parts += body.values()
        start = pos
    term.parts = parts
    return merges

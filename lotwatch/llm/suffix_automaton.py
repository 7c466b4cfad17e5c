"""A generalised suffix automaton over words (Blumer et al., Theor. Comput. Sci. 1985).

Each state represents the word sequences that share the same end positions in the items. Its suffix
link points to the state of their longest suffix outside that set. Running a text through the
automaton gives, at each word, the length of the longest sequence that ends there and occurs in
any item.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_ROOT, _NONE = 0, -1


class Matches(NamedTuple):
    """Window matches in a text: disjoint word spans, matched item ids and longest match length."""

    spans: list[tuple[int, int]]
    items: set[int]
    longest: int


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, using a few dozen bytes per indexed word.

    The edges of state s run from ``edges_from[s]`` up to ``edges_from[s + 1]``, sorted by word id.
    A mark records that a state's sequence of ``mark_length`` words is a window of one or more
    items. The marks of s and all its suffixes form a linked list that starts at ``first_mark[s]``
    and follows ``next_mark``.
    """

    vocabulary: dict[bytes, int]
    shortest_window: int
    link: array
    length: array
    edges_from: array
    edge_word: array
    edge_target: array
    first_mark: array
    next_mark: array
    mark_length: array
    items_from: array
    mark_items: array

    def match(self, words: Sequence[bytes], max_window: int) -> Matches:
        """Find every occurrence of an item window. No item's window may exceed ``max_window``.

        A match shorter than ``max_window`` is capped at the matched window's length, because the
        remainder may come from an item with no matching window. This keeps results independent of
        how items are partitioned across automata.
        """
        spans, hits, longest = [], set(), 0
        # Out-of-vocabulary words reset to the root, so skip runs too short to contain a window.
        in_vocabulary = bytes(map(self.vocabulary.__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % self.shortest_window, in_vocabulary):
            steps = self._walk(words[run.start() : run.end()])
            for end, (state, match_len) in enumerate(steps, run.start() + 1):
                mark = self.first_mark[state]
                while mark != _NONE:
                    if (window := self.mark_length[mark]) <= match_len:
                        hits.add(mark)
                        longest = max(
                            longest, match_len if match_len >= max_window else window
                        )
                        add_span(spans, end - window, end)
                    mark = self.next_mark[mark]
        item_ids = (
            self.mark_items[self.items_from[m] : self.items_from[m + 1]] for m in hits
        )
        return Matches(spans, set().union(*item_ids), longest)

    def _walk(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and longest match length after each word. All must be in-vocabulary."""
        edges_from = self.edges_from
        edge_word = self.edge_word
        state = _ROOT
        match_len = 0
        for word in map(self.vocabulary.__getitem__, words):
            while True:
                edges_end = edges_from[state + 1]
                edge = bisect_left(edge_word, word, edges_from[state], edges_end)
                if edge < edges_end and edge_word[edge] == word:
                    break
                state = self.link[state]
                match_len = self.length[state]
            state = self.edge_target[edge]
            match_len = match_len + 1
            yield state, match_len


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging overlapping or adjacent ones. Spans must be added in ``end`` order."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def build(
    items: Iterable[Sequence[bytes]], window_size: Callable[[int], int]
) -> SuffixAutomaton:
    """Build the automaton. Item ids start at 0; an n-word item has ``window_size(n)``-word windows."""
    vocabulary: dict[bytes, int] = {}
    encoded = [
        [vocabulary.setdefault(word, len(vocabulary)) for word in item]
        for item in items
    ]
    builder = _AutomatonBuilder()
    for item in encoded:
        state = _ROOT
        for word in item:
            state = builder.extend(state, word)

    marks: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
    window_sizes = {
        item_id: window_size(len(item)) for item_id, item in enumerate(encoded) if item
    }
    for item_id, size in window_sizes.items():
        for state in builder.window_states(encoded[item_id], size):
            marks[state][size].add(item_id)

    first_mark = [_NONE] * len(builder.link)
    next_mark = []
    flat_marks = []
    for state in sorted(range(1, len(builder.link)), key=builder.length.__getitem__):
        first_mark[state] = first_mark[builder.link[state]]
        for mark in sorted(marks.get(state, {}).items()):
            next_mark.append(first_mark[state])
            first_mark[state] = len(flat_marks)
            flat_marks.append(mark)

    fields = dict(
        link=builder.link,
        length=builder.length,
        edges_from=accumulate(map(len, builder.edges), initial=0),
        edge_word=(word for edges in builder.edges for word in sorted(edges)),
        edge_target=(edges[word] for edges in builder.edges for word in sorted(edges)),
        first_mark=first_mark,
        next_mark=next_mark,
        mark_length=(size for size, _ in flat_marks),
        items_from=accumulate((len(item_ids) for _, item_ids in flat_marks), initial=0),
        mark_items=(item_id for _, item_ids in flat_marks for item_id in item_ids),
    )
    arrays = {name: array("i", values) for name, values in fields.items()}
    return SuffixAutomaton(vocabulary, min(window_sizes.values(), default=1), **arrays)


class _AutomatonBuilder:
    """Mutable state for constructing a suffix automaton incrementally."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.link = [_NONE]
        self.length = [0]

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to the item prefix ending in state ``last`` and return the new state."""
        if word in self.edges[last]:
            return self._exact_target(last, word)
        new_state = self._add(self.length[last] + 1, {}, _ROOT)
        while last != _NONE and word not in self.edges[last]:
            self.edges[last][word] = new_state
            last = self.link[last]
        if last != _NONE:
            self.link[new_state] = self._exact_target(last, word)
        return new_state

    def window_states(self, item: list[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` words in a previously added item."""
        state = _ROOT
        for prefix_len, word in enumerate(item, 1):
            state = self.edges[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if prefix_len >= size:
                yield state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the edge's target, cloning it first if it also represents longer sequences."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, dict(self.edges[target]), self.link[target]
        )
        self.link[target] = clone
        while state != _NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

"""Find the minimum-cost repair of a conversation using weighted CYK parsing.

A valid conversation is either empty, or an optional system turn followed by alternating user and
assistant turns, ending with the assistant. The grammar is in Chomsky normal form. Its nonterminals
are *fragments* of a valid conversation, identified by their first and last role. The cost of
deriving a fragment from a span of rows is the total cost of the edits required.

Each row is encoded as one letter for its role: s (system), u (user), a (assistant) or o (other).
Upper case marks truncated text, and x marks a row that must be deleted. An *audit* is an edit
script with one letter per edit: K (keep), R (reassign role), D (delete) or I (insert).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched, product
from typing import NamedTuple

# Allowed role transitions between consecutive turns.
LEGAL_PAIRS = ("su", "ua", "au")

EMPTY_FRAGMENT = ""
_FRAGMENTS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_ACCEPTING_FRAGMENTS = (EMPTY_FRAGMENT, "ua", "sa")

# Binary production rules as (parent, left child, right child).
_RULES = [
    *(
        (a[0] + b[1], a, b)
        for a, b in product(_FRAGMENTS, repeat=2)
        if a[1] + b[0] in LEGAL_PAIRS
    ),
    *((fragment, EMPTY_FRAGMENT, fragment) for fragment in _FRAGMENTS),
    *(
        (fragment, fragment, EMPTY_FRAGMENT)
        for fragment in (EMPTY_FRAGMENT, *_FRAGMENTS)
    ),
]

_ROWS_PER_CHART = 8
_SPAN_CACHE_SIZE = 20_000

# Maps each fragment a span can derive to its minimum (cost, audit). Ties on cost are broken by the
# lexicographically smallest audit.
Cell = dict[str, tuple[int, str]]


class Costs(NamedTuple):
    """Edit costs, plus a penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def combine(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Compute a span's chart cell by applying every binary rule to each of the given splits."""
    cell: Cell = {}
    for left, right in splits:
        for parent, left_child, right_child in _RULES:
            if left_child in left and right_child in right:
                (left_cost, left_audit), (right_cost, right_audit) = (
                    left[left_child],
                    right[right_child],
                )
                candidate = left_cost + right_cost, left_audit + right_audit
                if parent not in cell or candidate < cell[parent]:
                    cell[parent] = candidate
    return cell


def merge_adjacent_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into one by pairwise tree reduction.

    Splitting a fragment at any point gives two fragments, so one split is equivalent to trying all.
    """
    while len(cells) > 1:
        cells = [
            combine([pair]) if len(pair) == 2 else pair[0] for pair in batched(cells, 2)
        ]
    return cells[0] if cells else {EMPTY_FRAGMENT: (0, "")}


class RepairParser:
    """CYK parser that caches the cells of identical spans across conversations.

    Insertions are attached to the following row, so every audit of a span ends with the edit for
    its last row and none is a prefix of another. The smallest audit for two adjacent spans is
    therefore the concatenation of the smallest audit for each.
    """

    def __init__(self, costs: Costs):
        self._costs = costs
        self._chart: dict[str, Cell] = {}
        self._insertions = self._insertion_closure()

    def repair(self, rows: str) -> tuple[int, str]:
        """Return the cost and audit of the cheapest edits that make a full conversation valid."""
        return self.finish(self.cell(rows))

    def cell(self, rows: str) -> Cell:
        """Compute the cell for a span of any length in linear time."""
        starts = range(0, len(rows), _ROWS_PER_CHART)
        return merge_adjacent_cells(
            [self._charted(rows[start : start + _ROWS_PER_CHART]) for start in starts]
        )

    def finish(self, cell: Cell) -> tuple[int, str]:
        """Return the best valid repair from a full conversation's cell, allowing trailing insertions."""
        final_cell = combine([(cell, self._insertions)])
        return min(
            final_cell[fragment]
            for fragment in _ACCEPTING_FRAGMENTS
            if fragment in final_cell
        )

    def _charted(self, rows: str) -> Cell:
        """Fill the CYK chart bottom-up for a short span, trying every split, and return its cell."""
        chart = self._chart
        if rows in chart:
            return chart[rows]
        if len(chart) > _SPAN_CACHE_SIZE:
            chart.clear()
        for length in range(1, len(rows) + 1):
            for start in range(len(rows) - length + 1):
                if (span := rows[start : start + length]) not in chart:
                    splits = (
                        (chart[span[:mid]], chart[span[mid:]])
                        for mid in range(1, length)
                    )
                    chart[span] = combine(splits) if length > 1 else self._leaf(span)
        return chart[rows]

    def _leaf(self, row: str) -> Cell:
        """Build the cell for one row from its terminal rules, allowing insertions before it."""
        terminal_cell = {EMPTY_FRAGMENT: (self._costs.delete, "D")}
        if row != "x":
            penalty = self._costs.truncated * row.isupper()
            role = row.lower()
            terminal_cell |= dict.fromkeys(
                ["uu", "aa"], (self._costs.rerole + penalty, "R")
            )
            if role != "o":
                terminal_cell[role * 2] = penalty, "K"
        return combine([(self._insertions, terminal_cell)])

    def _insertion_closure(self) -> Cell:
        """Compute the cell for the empty span: all fragments derivable from insertions alone."""
        cell = {
            EMPTY_FRAGMENT: (0, ""),
            **dict.fromkeys(["uu", "aa"], (self._costs.insert, "I")),
        }
        while (next_cell := combine([(cell, cell)])) != cell:
            cell = next_cell
        return cell

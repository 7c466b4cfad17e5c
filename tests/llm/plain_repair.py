"""Reference conversation repair: uniform-cost search over edits for a valid role sequence."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def find_violations(rows):
    for index, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in rows[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    rows, rerole_cost=3, delete_cost=4, insert_cost=3, truncated_cost=3
):
    """Return the cost, audit string and turns of the cheapest repair of (role, text) rows."""
    violations = list(find_violations(rows))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, turns = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(turns)
        edits = [("I", insert_cost, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            edits.append(("D", delete_cost, []))
        if index < len(rows) and violations[index] in (None, "truncated"):
            penalty = truncated_cost * bool(violations[index])
            edits += [
                ("R", rerole_cost + penalty, [(role, rows[index][1])])
                for role in ("user", "assistant")
            ]
            edits += [("K", penalty, [rows[index]])] * bool(rows[index][0])
        for edit, edit_cost, new_turns in edits:
            next_index = index + (edit != "I")
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, next_index, (*turns, *new_turns)),
            )


def group_conversation_turns(rows):
    """Group rows by conversation ID into sorted (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for row in rows:
        conversations[row["conv_id"]].append(
            (row["turn"], row["role"], row["text"] or "")
        )
    return {
        conv_id: sorted(
            turns, key=lambda row: [(value is not None, value) for value in row]
        )
        for conv_id, turns in conversations.items()
    }


def report(rows):
    """Return the repair report fields, excluding the ID, for one conversation's sorted rows."""
    messages = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violations, (cost, audit, turns) = list(
        find_violations(messages)
    ), find_min_cost_repair(messages)
    initials = [(role or "?")[0] for role, _ in messages]
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    violation_counts = map(violations.count, ("blank", "duplicate", "truncated"))
    return gaps, *violation_counts, illegal_transitions, cost, audit, digest

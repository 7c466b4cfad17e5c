"""Tests for conversation repair against a brute-force reference. All chat turns are synthetic."""

import random
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.conversation_repair import (
    PART_BYTES,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from lotwatch.llm.repair_grammar import Costs, RepairParser
from lotwatch.llm.tables import CONVERSATIONS
from lotwatch.scaling.workspace import written_table
from tests.compare import assert_rows
from tests.llm import plain_repair
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.rows import make_df

ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = ["Yes.", "No!\n", "Why? \t\v", "cut off", "no break.\xa0", "", " \r\f", None]


def make_turns_from_letters(letters):
    endings = [("" if letter.isupper() else ".") for letter in letters]
    texts = [
        "" if letter == "x" else f"{i}{endings[i]}" for i, letter in enumerate(letters)
    ]
    return list(zip(letters.lower(), texts))


def make_edge_case_conversations():
    rng, rows = random.Random(3), []
    for conv_id, length in [
        (None, 9),
        (0, 150),
        *((n, rng.randint(1, 9)) for n in range(1, 60)),
    ]:
        for _ in range(length):
            text = rng.choice([*TEXTS, *(f"Turn {len(rows)}." for _ in range(12))])
            turn = rng.choice([None, *range(-2, length + 2)])
            rows.append(
                dict(conv_id=conv_id, turn=turn, role=rng.choice(ROLES), text=text)
            )
    long_turn = dict(
        conv_id=70, turn=2**62, role="user", text=generate_text(1, 70_000) + "."
    )
    duplicate_turn = dict(conv_id=71, turn=1, role="user", text="Again.")
    return [
        *rows,
        *rows[::17],
        long_turn,
        dict(long_turn, turn=0, role="tool"),
        *[duplicate_turn] * 40,
    ]


def test_parser_matches_reference_for_all_short_conversations():
    parser = RepairParser(Costs())
    for length in range(5):
        for letters in map("".join, product("suaoUAx", repeat=length)):
            assert (
                parser.repair(letters)
                == plain_repair.find_min_cost_repair(make_turns_from_letters(letters))[
                    :2
                ]
            )


@settings(max_examples=300, deadline=None)
@given(st.text("suaoSUAOx", max_size=40), st.tuples(*[st.integers(1, 5)] * 4))
def test_parser_matches_reference_for_random_conversations_and_costs(letters, costs):
    expected = plain_repair.find_min_cost_repair(
        make_turns_from_letters(letters), *costs
    )
    assert RepairParser(Costs(*costs)).repair(letters) == expected[:2]


def test_parsing_takes_linear_time():
    letters = "".join(random.Random(0).choices("suaUAx", k=30_000))
    start_time = time.process_time()
    assert len(RepairParser(Costs()).repair(letters)[1].replace("I", "")) == len(
        letters
    )
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 1500], ids=["whole", "in parts"])
def test_edge_case_conversations_match_brute_force(spark, at_scale, part_bytes):
    rows = make_edge_case_conversations()
    input_df = with_colliding_columns(make_df(spark, CONVERSATIONS, *rows))
    repairs = written_table(repair_conversations(input_df, part_bytes=part_bytes))
    conversations = plain_repair.group_conversation_turns(rows)
    assert_rows(
        repair_report(repairs),
        [(c, *plain_repair.report(conversations[c])) for c in conversations],
    )
    expected = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(
            plain_repair.find_min_cost_repair([row[1:] for row in turns])[2]
        )
    ]
    assert_rows(repaired_turns(repairs).select(CONVERSATIONS.columns), expected)
    max_part_length = repairs.selectExpr("max(length(speakers))").first()[0]
    assert max_part_length > 150 if part_bytes == PART_BYTES else max_part_length <= 5


def test_repaired_turns_track_lineage_with_single_shuffle(spark, capsys):
    messages = [
        (3, "assistant", "Hello."),
        (4, "user", " "),
        (7, "tool", "Hi?"),
        (8, "agent", "Ok."),
    ]
    rows = (
        dict(conv_id=1, turn=turn, role=role, text=text)
        for turn, role, text in messages
    )
    turns = repaired_turns(repair_conversations(make_df(spark, CONVERSATIONS, *rows)))
    turns.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows(
        turns.drop("conv_id"),
        [
            *((0, "user", "", None, "I"), (1, "assistant", "Hello.", 3, "K")),
            *((2, "user", "Hi?", 7, "R"), (3, "agent", "Ok.", 8, "K")),
        ],
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    repairs = repair_conversations(CONVERSATIONS.empty(spark))
    assert repair_report(repairs).collect() == repaired_turns(repairs).collect() == []
    with pytest.raises(ValueError):
        repair_conversations(CONVERSATIONS.empty(spark), Costs(insert=0))

"""Tests for conversation repair. All turns are synthetic and deliberately corrupted."""

import hashlib
import random
import re
from itertools import product

import pytest

from sparkrefine.llm import repair_search as search
from sparkrefine.llm.chat import format_conversations
from sparkrefine.llm.conversation_repair import (
    repair_conversations,
    repaired_turns,
    report_repairs,
)
from tests.llm import plain_repair
from tests.support.frames import assert_rows, get_physical_plan
from tests.support.plain_results import group_by_key

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, place string, part string, n_turns string"


def make_turns_df(spark, turns):
    return spark.createDataFrame(
        [(*turn, "clash", "clash", "clash") for turn in turns], TURNS_SCHEMA
    ).coalesce(3)


def parse_roles_and_faults(shape):
    return [*shape.lower()], [
        "blank" if mark == "-" else "truncated" if mark.isupper() else None
        for mark in shape
    ]


def search_best_repair(shape):
    return search.find_cheapest_path(
        search.build_layers(shape + search.CLOSING), search.START, search.DONE
    )[:2]


def test_search_matches_exhaustive_enumeration_on_short_shapes():
    for shape in (
        "".join(marks)
        for length in range(4)
        for marks in product("suaxU-", repeat=length)
    ):
        assert search_best_repair(shape) == min(
            plain_repair.enumerate_repairs(*parse_roles_and_faults(shape))
        ), shape


@pytest.mark.parametrize("marks", ["suaxSUAX-", "ua", "u", "a", "-s", "x"])
def test_search_matches_dp_on_long_shapes_with_many_ties(marks):
    rng = random.Random(marks)
    for length in [*range(4, 30), 143, 144, 145, 2000]:
        shape = "".join(rng.choices(marks, k=length))
        assert search_best_repair(shape) == plain_repair.find_best_repair_dp(
            *parse_roles_and_faults(shape)
        ), shape


def test_repair_returns_corrected_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("tool", "Yo."),
        ("user", "Why?"),
        ("user", ""),
    ]
    parts = repair_conversations(
        make_turns_df(spark, [(1, turn, *row) for turn, row in enumerate(turns)])
    )
    expected_turns = [
        (0, *turns[0]),
        (1, *turns[1]),
        (3, "assistant", "Yo."),
        (4, *turns[4]),
        (None, "assistant", ""),
    ]
    assert_rows(parts.drop("rows"), [(1, 0, True, 10, "KKDRKDI", expected_turns)])
    assert get_physical_plan(report_repairs(parts)).count("Exchange") == 1


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_edge_case_turns_match_brute_force_for_any_part_size(spark, turns_per_part):
    rng = random.Random(13)
    texts = [None, "", " \t\n", "\xa0", "Same.", "Same.", "cut", "Done! \r\n", "é📎?"]
    turns = [
        (
            rng.choice([None, 0, 0, rng.randrange(200), rng.randrange(200)]),
            rng.choice([None, *range(-5, 40, rng.choice([1, 7]))]),
            rng.choice(
                ["user", "assistant"] * 4
                + ["system", "agent", "tool", "User", "", None]
            ),
            rng.choice([*texts, *[f"Turn {i}."] * 20]),
        )
        for i in range(1200)
    ]
    turns += [
        *turns[:40],
        (900, None, "user", "x" * 300_000),
        *((901, 2 * n, "user", "") for n in range(9)),
    ]
    conversations = group_by_key((row[0], row[1:]) for row in turns) | {902: []}
    parts = repair_conversations(make_turns_df(spark, turns), turns_per_part)
    actual = report_repairs(
        parts, spark.createDataFrame(zip([*conversations] * 2), "conv_id long")
    )
    assert_rows(
        actual,
        [plain_repair.report(*conversation) for conversation in conversations.items()],
    )


def test_repaired_turns_are_numbered_without_gaps_and_can_be_formatted(spark):
    rng, roles = random.Random(3), ["user", "assistant", "system", "tool", None]
    turns = [
        (
            conv_id,
            3 * turn,
            rng.choice(roles),
            rng.choice([None, "Same.", "cut", f"Turn {turn}."]),
        )
        for conv_id, n_turns in {None: 12, 1: 60, 2: 8, 3: 5}.items()
        for turn in range(n_turns)
    ]
    repaired_df = repaired_turns(
        repair_conversations(
            make_turns_df(spark, [*turns, (4, 0, "user", " ")]), turns_per_part=8
        )
    )
    actual, original = (
        group_by_key((row[0], row[1:]) for row in rows)
        for rows in (repaired_df.collect(), turns)
    )
    assert actual.keys() == original.keys()
    for conv_id, conv_turns in actual.items():
        turn_numbers, roles, texts, original_numbers = zip(*sorted(conv_turns))
        lines, text_by_turn = "\n".join(map("{}:{}".format, roles, texts)), {
            row[0]: row[2] for row in original[conv_id]
        }
        assert (
            hashlib.sha256(lines.encode()).hexdigest()
            == plain_repair.report(conv_id, original[conv_id])[-1]
        )
        assert turn_numbers == tuple(range(len(conv_turns))) and re.fullmatch(
            "s?(ua)+", "".join(role[0] for role in roles)
        )
        assert texts == tuple(text_by_turn.get(turn, "") for turn in original_numbers)
    assert_rows(
        format_conversations(repaired_df).select("conv_id", "n_turns"),
        zip(actual, map(len, actual.values())),
    )


def test_repairs_large_conversation_in_parts(spark, as_if_large):
    turns = spark.range(20_000).selectExpr(
        "1L AS conv_id",
        "id - id % 3 * (id % 2) AS turn",
        "if(id % 2 = 0 OR hash(id) % 9 = 0, 'user', 'assistant') AS role",
        "if(id % 3 = 0, 'Again.', id || '.') AS text",
    )
    parts = repair_conversations(turns)
    assert_rows(parts.selectExpr("max(size(rows))", "count(*)"), [(256, 79)])
    assert_rows(
        report_repairs(parts),
        [plain_repair.report(1, [row[1:] for row in turns.collect()])],
    )


def test_empty_input_returns_no_repairs(spark):
    assert_rows(report_repairs(repair_conversations(make_turns_df(spark, []))), [])
    assert_rows(repaired_turns(repair_conversations(make_turns_df(spark, []))), [])

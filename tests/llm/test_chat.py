"""Tests for chat formatting. All turns are synthetic, and many imitate control tokens."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from sparkrefine.llm.chat import (
    format_conversations,
    long_conversations,
    extract_loss_texts,
    parse_turns,
    compute_round_trip_digests,
)
from tests.llm import plain
from tests.support.frames import assert_rows, get_physical_plan, evaluate_expression

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, source string, part string"
)
TEXT_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|",
    "<",
    "|",
    "\n",
    "&",
    "&amp;",
    "&lt;",
    "&lt;|",
    "&#10;",
    "amp;",
    "📎",
    "a ",
]


def make_turns_df(spark, turns):
    return spark.createDataFrame(
        [(*turn, "clash", "clash") for turn in turns], TURNS_SCHEMA
    )


def test_escapes_content_only_where_required(spark):
    turns = [
        (1, 0, "user", "a & b\n< c"),
        (1, 1, "assistant", "x & <|im_end|>"),
        (1, 2, "assistant", "&amp;"),
    ]
    formatted = (
        "<|im_start|>user\na & b\n< c<|im_end|>\n"
        "<|im_start|>assistant\nx & &lt;|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n&amp;amp;<|im_end|>\n"
    )
    assert_rows(
        format_conversations(make_turns_df(spark, turns)),
        [(1, 0, formatted, [(59, 76), (109, 118)], 3, 2)],
    )


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark):
    rng = random.Random(3)

    def make_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    turns = [
        (
            rng.choice([None, *range(80)]),
            rng.choice([None, *range(-9, 20)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice(
                [
                    None,
                    make_adversarial_text(),
                    make_adversarial_text(),
                    make_adversarial_text(),
                ]
            ),
        )
        for _ in range(2000)
    ]
    turns += [*turns[:50], (99, 0, "assistant", "é<|" * 200_000)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    parts = format_conversations(make_turns_df(spark, turns), turns_per_part=8)
    formatted = col("formatted")
    parsed = defaultdict(list)
    loss_texts = defaultdict(list)
    parsed_df = parts.select(
        "part",
        "conv_id",
        parse_turns(formatted),
        extract_loss_texts(formatted, col("loss_spans")),
    )
    for _, conv_id, part_turns, part_loss_texts in sorted(
        parsed_df.collect(), key=lambda row: row.part
    ):
        parsed[conv_id] += part_turns
        loss_texts[conv_id] += part_loss_texts
    assert parsed == expected
    assert loss_texts == {
        key: [text for role, text in conv if role == "assistant"]
        for key, conv in expected.items()
    }


def test_parser_returns_null_for_malformed_turns(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [
        "",
        valid,
        "user\nhi<|im_end|>\n",
        valid + "x",
        valid[:-1],
        "<|im_start|>user<|im_end|>\n",
        f"x{valid}",
    ]
    assert evaluate_expression(spark, parse_turns, texts) == [
        [],
        [("user", "hi")],
        *[[None]] * 4,
        [None, ("user", "hi")],
    ]


def test_splits_large_conversation_into_parts_without_python_udfs(spark):
    parts = format_conversations(
        spark.range(10_240).selectExpr(
            "1 conv_id", "id turn", "'user' role", "'hi' text"
        )
    )
    assert_rows(parts.select("part", "n_turns"), [(part, 256) for part in range(40)])
    assert get_physical_plan(parts).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(parts)


@pytest.mark.parametrize(("conv_id", "n_numbers"), [(1, 3), (None, 0)])
def test_part_size_limit_holds_for_tied_or_null_turn_numbers(spark, conv_id, n_numbers):
    tied_turns = [
        (conv_id, i % n_numbers if n_numbers else None, "user", f"{i % 2000}")
        for i in range(2600)
    ]
    turns = make_turns_df(
        spark,
        [
            *tied_turns,
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (3, 0, "user", "b"),
            (3, 300, "", "c"),
        ],
    )
    parts = format_conversations(turns).select(
        "conv_id", "part", parse_turns(col("formatted"))
    )

    ordered = [
        turn[2:]
        for turn in sorted(tied_turns, key=lambda turn: (turn[1] or 0, turn[3]))
    ]
    other_parts = [
        (2, 0, [("user", "a")] * 2),
        (3, 0, [("user", "b")]),
        (3, 1, [("", "c")]),
    ]
    assert_rows(
        parts,
        [
            *other_parts,
            *((conv_id, part, ordered[256 * part :][:256]) for part in range(11)),
        ],
    )
    assert_rows(long_conversations(turns), [(conv_id, True), (3, False)])


def test_round_trip_digests_match_source_for_generated_long_and_tied_conversations(
    spark, data_root
):
    generated_df = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    long_df = spark.range(1400).selectExpr(
        "-1 - id % 2", "id % 2 * id", "if(id % 3 = 0, NULL, 'assistant')", "id || '<|'"
    )
    turns = generated_df.union(long_df)
    assert_rows(
        compute_round_trip_digests(turns).drop("formatted_chars"),
        plain.compute_chat_digests(turns.collect()),
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows(format_conversations(make_turns_df(spark, [])), [])

"""Example-based and randomized tests for text expressions. All names and malformed texts are synthetic."""

from datetime import date
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sparkrefine.functions.arrays import distinct_text, start_offsets
from sparkrefine.functions.dates import compact_date, dashed_date
from sparkrefine.functions.decoding import (
    name_key,
    name_keys,
    plain_prose,
    web_text,
    web_texts,
)
from sparkrefine.functions.name_rules import (
    initials_matches,
    located_initials,
    nickname_matches,
)
from sparkrefine.functions.scoring import Weights, confidence, shape_score
from sparkrefine.functions.sentences import has_role_word, sentences
from sparkrefine.functions.text import label_key, last_segment, one_line
from sparkrefine.operators.people import (
    extract_people,
    find_people,
    flag_role_context,
    resolve_aliases,
)
from sparkrefine.operators.text import prepare_text
from tests.support import plain_text
from tests.support.frames import assert_rows, evaluate_expression
from tests.support.odd_tables import COMBINING_ACUTE, EM_SPACE, NO_BREAK_SPACE

EXAMPLES = {
    last_segment: {"a/b?x=1#t": "b?x=1#t", "a/b/": "", "ab": "ab"},
    web_text: {
        "a+b%20c": "a+b c",
        "100%": "100%",
        "%E9": "\N{REPLACEMENT CHARACTER}",
        "%2520": "%20",
        "&amp;amp;": "&",
        "&amp;amp;amp;": "&amp;",
        "&copy=1": "©=1",
        "a&#1;&#11;&#x7f;&#xFFFE;b": "a\x01\x0b\x7f￾b",
        "&#0;&#xD800;&#x110000;": "\N{REPLACEMENT CHARACTER}" * 3,
        "&#128;&#X81;&#65b&#;&#x;": "€\x81Ab&#;&#x;",
        "&#38;#38;#38;": "&#38;",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
        "<b>ﬁrm</b>": "<b>firm</b>",
    },
    one_line: {
        "merg-\n er": "merger",
        "End.\r\n\r\nNext": "End.. Next",
        f" a{NO_BREAK_SPACE}\tb\nc\rd ": "a b c\rd",
    },
    plain_prose: {
        "a &amp b": "a &amp b",
        "é &amp b": "é & b",
        "a &amp; b": "a & b",
        "a &nbsp;b": "a  b",
    },
    name_key: {
        "José O’Neil-Núñez": "jose oneil nunez",
        "Søren Groß": "s ren gro",
        "李明": "",
        "Z&eacute;": "ze",
    },
    label_key: {
        "Frevgard - North": "frevgard  north",
        " New_Halvex! ": "new_halvex",
        "São B.": "são b",
        "--": "",
    },
    dashed_date: {
        "2024-7-1": date(2024, 7, 1),
        "2024-02-30": None,
        "2024-07-01 ": None,
        "2024-07": None,
    },
    compact_date: {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "2024071": None,
        "00000101": None,
    },
    has_role_word: {
        "co-counsel": True,
        "LED BY": True,
        "partnership": False,
        "handled by": False,
        "éteam": False,
    },
    initials_matches: {
        "AB McVorn": ["AB McVorn"],
        "AB Ko": [],
        "AB O'Vorn": [],
        "LLP Partners": [],
    },
    nickname_matches: {
        "Robert (r.j.) Vale": [("Robert (rj) Vale", "RJ Vale", "Robert Vale")],
        "Ana (AB) McVorn": [],
        "Ana( AB )  Vorn-Kel": [("Ana (AB) Vorn-", "AB Vorn-", "Ana Vorn-")],
    },
    shape_score: {
        "Ana": 0.0,
        "": 0.0,
        "Ana Ruiz": 0.7,
        "Ana & R2": 0.3,
        "A B C D E": 0.45,
    },
    confidence: {
        "Ana": None,
        "Ana\tRuiz": None,
        "Ana Ruiz": 0.845,
        "Ana (A) Ruiz": 0.895,
        "A B C D E": 0.758,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_matches_examples_and_propagates_null(spark, function):
    assert evaluate_expression(spark, function, [*EXAMPLES[function], None]) == [
        *EXAMPLES[function].values(),
        None,
    ]


def test_array_functions_preserve_order_and_handle_nulls(spark):
    arrays = [["b", None, "É", "b"], [None], [], None]
    assert evaluate_expression(spark, web_texts, arrays, "array<string>") == [
        ["b", None, "É", "b"],
        [None],
        [],
        [],
    ]
    assert evaluate_expression(spark, name_keys, arrays, "array<string>") == [
        ["b", None, "e", "b"],
        [None],
        [],
        None,
    ]
    assert evaluate_expression(spark, distinct_text, arrays, "array<string>") == [
        "b,É",
        "",
        "",
        "",
    ]


def test_sentences_do_not_end_at_titles_or_initials(spark):
    actual = evaluate_expression(
        spark,
        sentences,
        ["Dr. K. Vorn came; so did Mr.\nKel. Fees rose 1.5%!Yes. ", " ", None],
    )
    assert actual == [
        ["Dr. K. Vorn came;", "so did Mr.", "Kel.", "Fees rose 1.5%!Yes."],
        [],
        [],
    ]


def test_start_offsets_match_prefix_sums_for_any_array_size(spark):
    lengths = [
        [(7 * i) % 5 for i in range(n)] for n in (0, 1, 2, 3, 4, 5, 64, 65, 1000)
    ]
    expected = [list(accumulate(values, initial=0))[:-1] for values in lengths]
    assert evaluate_expression(spark, start_offsets, lengths, "array<int>") == expected


def test_word_lists_and_weights_are_configurable(spark):
    assert evaluate_expression(
        spark, lambda text: has_role_word(text, ["c.e.o"]), ["C.E.O", "cxexo"]
    ) == [True, False]
    assert evaluate_expression(
        spark, lambda text: initials_matches(text, ["AB"]), ["AB Vorn, US Desk"]
    ) == [["US Desk"]]
    assert evaluate_expression(
        spark, lambda name: confidence(name, Weights(role=0.9)), ["Ana Ruiz"]
    ) == [1.0]


def test_resolve_aliases_uses_last_alias_definition(spark):
    candidates = [
        "rj vale",
        "Ana  O’Kel",
        None,
        "ana o'kel",
        "Ána O'Kel",
        "Rita (RJ) Vale",
    ]
    aliases = [("RJ Vale", "Robert (RJ) Vale"), ("rj vale", "Rita (RJ) Vale")]
    schema = "candidates array<string>, aliases array<struct<alias_name: string, canonical: string>>"
    documents_df = spark.createDataFrame(
        [(candidates, aliases), (["rj vale"], None), (None, aliases)], schema
    )
    expected = [(["Rita (RJ) Vale", "Ana  O’Kel", "Ána O'Kel"],), (["rj vale"],), ([],)]
    assert_rows(
        resolve_aliases(documents_df, "candidates", "aliases").select("people"),
        expected,
    )


FRAGMENTS = [
    *[
        "team ",
        " Partner ",
        "led by",
        "AB ",
        "US ",
        "AB Vorn",
        "Ana (AB) Vorn",
        "Ana",
        "Vorn",
        "(a.b.)",
        "Mr",
        "K",
    ],
    *[
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x85",
        "\x1c",
        "\0",
        NO_BREAK_SPACE,
        EM_SPACE,
        ".",
        ". ",
        "!",
        ";",
        "-",
        "'",
        "’",
    ],
    *[
        "é",
        COMBINING_ACUTE,
        "ß",
        "İ",
        "Σ",
        "²",
        "_",
        "7",
        "𝐁",
        "📎",
        "ﬁ",
        "&amp;",
        "&amp",
        "&#x41;",
        "%",
        "%C3",
        "%A9",
    ],
]
RANDOM_TEXTS = st.randoms(use_true_random=True).map(
    lambda rng: [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=RANDOM_TEXTS)
def test_random_texts_match_python_reference(spark, texts):
    text_col = col("text")
    people_df = find_people(
        prepare_text(spark.createDataFrame(zip(texts), "text string"), "text"), "text"
    )
    extra_cols = (
        web_text(text_col),
        name_key(text_col),
        label_key(text_col),
        sentences(text_col),
        located_initials(text_col)["start_char"],
    )
    expected = [
        (
            value,
            plain_text.prepared(value),
            plain_text.people(value),
            plain_text.decoded(value),
            plain_text.key_of(value),
            plain_text.label(value),
            [sentence for _, sentence in plain_text.sentences(value)],
            [
                start
                for start, _ in plain_text.find_in_role_sentences(
                    plain_text.initials, value
                )
            ],
        )
        for value in texts
    ]
    assert_rows(people_df.select("*", *extra_cols), expected)


def test_extract_people_finds_all_names_in_order_in_long_text(spark):
    surnames = [
        "V" + "".join(chr(97 + int(digit)) for digit in f"{i:05d}")
        for i in range(40_000)
    ]
    text = " ".join(
        f"The team thanked Ana (AB) {surname} and later AB {surname}."
        for surname in surnames
    )
    assert len(text) > 2_000_000
    row = (
        extract_people(spark.createDataFrame([(text,)], "text string"), "text")
        .drop("text")
        .first()
    )
    assert row.persons_ml == [f"Ana (AB) {surname}" for surname in surnames]
    assert row.score_ml == [0.895] * len(surnames)


def test_flag_role_context_handles_spans_at_any_offset_in_long_text(spark):
    text = "".join(f"📎é\n{i} {'team' if i % 50 == 0 else ''} " for i in range(3000))
    spans = [
        (0, len(text)),
        *((start, start + 9) for start in range(0, len(text) - 9, 8)),
    ]
    df = spark.createDataFrame(
        [(text, spans)],
        "text string, spans array<struct<start_char: int, end_char: int>>",
    )
    expected = [
        (
            position,
            text[start:end],
            plain_text.has_role(text[:start][-120:] + text[start : end + 120]),
        )
        for position, (start, end) in enumerate(spans, 1)
    ]
    assert_rows(flag_role_context(df, "text", "spans"), expected)


@pytest.mark.parametrize(
    "unit", [" ", "\n", "-", "- ", "a", "A", "Aa-", "Aa'", "AB ", ". ", "&a", "("]
)
def test_long_repeated_patterns_do_not_hang_or_overflow(spark, unit):
    text = f"team x{unit * 100_000}x. The team thanked XY Vorn."
    prepared_df = prepare_text(spark.createDataFrame([(text,)], "text string"), "text")
    assert find_people(prepared_df, "clean_text").select("people").first().people == [
        "XY Vorn"
    ]

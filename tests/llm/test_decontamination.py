"""Tests for benchmark decontamination. All questions and names are synthetic."""

import random

import pytest

from sparkrefine.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from tests.llm import corpus, plain_templates
from tests.support.frames import assert_rows

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the mill every morning while {b} rides {y} {u} on an old bicycle. "
    "If {c} stops halfway to rest {p} feet, how many more {v} than {d} has {e} covered by noon?"
)
UNITS = {"u": "km", "v": "km", "p": "her"}
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Orvia", b="Tem", c="Orvia", d="Orvia", e="Tem", x=3, y=12, **UNITS
)
TEMPLATE_VARIANT = QUESTION_TEMPLATE.format(
    a="Zel",
    b="Bo",
    c="Zel",
    d="Zel",
    e="Bo",
    x="1,250.5",
    y="nine",
    u="m",
    v="m",
    p="his",
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    a="Zel", b="Bo", c="Cy", d="Di", e="Eve", x=4, y=5, u="miles", v="grams", p="their"
)
CASE_TRANSFORMS = str, str.lower, str.upper
SHORT_QUESTION = "Which river flows past the oldest mill?"
BENCHMARK = [
    (7, ORIGINAL_QUESTION),
    (8, ORIGINAL_QUESTION),
    (9, SHORT_QUESTION),
    (10, "Too short to tell"),
    (11, None),
    (None, ""),
]

CONTAMINATION_CASES = {
    ORIGINAL_QUESTION: (7, True),
    ORIGINAL_QUESTION.upper().replace(" ", " \n "): (7, True),
    ORIGINAL_QUESTION.lower().replace(",", " - ").replace(".", ""): (7, True),
    " ".join(ORIGINAL_QUESTION.split()[5:16]): (7, True),
    TEMPLATE_VARIANT: (7, False),
    SHORT_QUESTION: (9, True),
    INCONSISTENT_VARIANT: None,
    " ".join(ORIGINAL_QUESTION.split()[:9]): None,
    " ".join(reversed(ORIGINAL_QUESTION.split())): None,
    "too short, to TELL": (10, True),
    "Too short to": None,
    TEMPLATE_VARIANT.lower(): (7, False),
    TEMPLATE_VARIANT.upper(): (7, False),
    INCONSISTENT_VARIANT.lower(): None,
}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("sieve_bits", [(16, 28), (7, 7)])
def test_flags_copies_and_consistent_variants_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr("sparkrefine.llm.decontamination._SIEVE_BITS", sieve_bits)
    texts = [
        " ".join([*corpus.words(1, 20), passage, *corpus.words(2, 20)])
        for passage in CONTAMINATION_CASES
    ]
    docs = corpus.documents(spark, enumerate(texts))
    flagged = sorted(
        flag_contaminated(docs, make_benchmark_df(spark, BENCHMARK)).collect()
    )
    assert [[(p.item_id, p.is_verbatim) for p in row.passages] for row in flagged] == [
        [match] if match else [] for match in CONTAMINATION_CASES.values()
    ]
    assert [row.contaminated for row in flagged] == [
        match is not None for match in CONTAMINATION_CASES.values()
    ]
    assert flagged[4].passages == [
        (20, 20 + len(TEMPLATE_VARIANT.split()), 7, False, 1.0)
    ]


def test_slots_match_multi_word_values_in_item_and_document(spark):
    names = ["Zel", "Bo Tarn", "Dr. Ilse Marun", "Cy Ode Ferrow"]
    numbers = ["7", "twenty-five", "two hundred forty", "3 million", "1 1/2"]

    def make_variant(seed):
        rng = random.Random(seed)
        (name_a, name_b), (x, y) = rng.sample(names, 2), rng.sample(numbers, 2)
        return QUESTION_TEMPLATE.format(
            a=name_a,
            b=name_b,
            c=name_a,
            d=name_a,
            e=name_b,
            x=x,
            y=y,
            u="yards",
            v="yards",
            p="his",
        )

    item = QUESTION_TEMPLATE.format(
        a="Orvia Lun",
        b="Tem",
        c="Orvia Lun",
        d="Orvia Lun",
        e="Tem",
        x="sixty six",
        y=2,
        **UNITS,
    )
    inconsistent = QUESTION_TEMPLATE.format(
        a="Bo Tarn",
        b="Zel",
        c="Bo Ode",
        d="Cy Tarn",
        e="Eve",
        x=4,
        y=5,
        u="m",
        v="g",
        p="his",
    )
    texts = [*map(make_variant, range(40)), inconsistent]
    docs = corpus.documents(
        spark, enumerate(f"Set by Ana Vorn: {text} Answer it." for text in texts)
    )
    assert_rows(
        flag_contaminated(docs, make_benchmark_df(spark, [(1, item)])).select(
            "doc_id", "passages"
        ),
        [
            (n, [(4, 4 + len(text.split()), 1, False, 1.0)] * (text != inconsistent))
            for n, text in enumerate(texts)
        ],
    )


def test_reports_one_passage_per_copy_even_if_only_partly_verbatim(spark):
    n_words = len(ORIGINAL_QUESTION.split())
    modified = ORIGINAL_QUESTION.replace("12", "one dozen")
    docs = corpus.documents(spark, [(1, f"{ORIGINAL_QUESTION} {modified}")])
    (row,) = flag_contaminated(docs, make_benchmark_df(spark, BENCHMARK)).collect()
    assert row.passages == [
        (0, n_words, 7, True, 1.0),
        (n_words, 2 * n_words + 1, 7, True, 1.0),
    ]


def test_lists_of_numbers_or_names_are_not_treated_as_templates(spark):
    items = [(1, "1 2 3 4 5 6 7 8 9 10 11"), (2, " ".join(corpus.words(3, 12)).title())]
    texts = [
        "5 9 2 8 1 7 3 6 4 0 12",
        " ".join(corpus.words(4, 30)).title(),
        items[0][1],
    ]
    docs = corpus.documents(spark, enumerate(texts))
    assert_rows(
        drop_contaminated(docs, make_benchmark_df(spark, items)).select("doc_id"),
        [(0,), (1,)],
    )


def test_edge_case_rows_are_each_checked_on_their_full_text(spark, docs):
    items = [
        corpus.prose(7)[100:300],
        corpus.prose("long", 30_000)[-200:],
        corpus.prose(6)[:200],
    ]
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, zip([1, 2, None], items))
    )
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df,
        [
            row
            for row in docs.collect()
            if not any(item in (row.text or "") for item in items)
        ],
    )


def test_empty_benchmark_flags_nothing(spark):
    flagged = flag_contaminated(
        corpus.documents(spark, [(1, ORIGINAL_QUESTION), (None, None)]),
        make_benchmark_df(spark, []),
    )
    assert_rows(
        flagged.select("doc_id", "contaminated", "n_passages"),
        [(1, False, 0), (None, False, 0)],
    )


def in_prose(text):
    return f"{corpus.prose(text, 8)}. {text} {corpus.prose(text[::-1], 8)}"


def get_flagged_ids(spark, texts, items):
    passages_df = find_benchmark_passages(
        corpus.documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    return {(row.doc_id, row.item_id) for row in passages_df.collect()}


def test_finds_near_identical_short_unspaced_and_slot_heavy_items_in_any_letter_case(
    spark,
):
    template = "{} walks {} km to the mill while {} rides {} km on a bicycle. After {} hours, how far has {} gone by noon?"
    pairs = [
        (
            template.format("Ada", 3, "Bo", 9, 2, "Ada"),
            template.format("Zel Marun", 4, "Cy", 8, 5, "Zel Marun"),
        ),
        (
            template.format("Ada", 3, "Bo", 9, 2, "Bo"),
            template.format("Zel", 4, "Dr. Cy Ode", 8, 5, "Dr. Cy Ode"),
        ),
        ("Who wrote Amber Fields first?", "Who wrote Amber Fields first?"),
        (
            "李明有3个苹果，他吃了1个，还剩几个？",
            "问：李明有12个苹果，他吃了5个，还剩几个？答案如下。",
        ),
        ("哪条河最长？", "请问哪条河最长呢"),
        (
            "Tom has 3 kg, Sue has 5 kg, Al has 9 kg. Total?",
            "Zel has 4 lb, Bo Tarn has 6 lb, Cy has one lb. Total?",
        ),
    ]
    items, variants = zip(*pairs)
    texts = [
        in_prose(transform(variant))
        for variant in variants
        for transform in CASE_TRANSFORMS
    ]
    matches = get_flagged_ids(
        spark,
        [*texts, "Who wrote Grey Mills first?", "ask who wrote the letter first"],
        items,
    )
    assert {(doc_id, doc_id // 3) for doc_id in range(18)} | {(18, 2)} <= matches
    assert not {(0, 1), (3, 0), (19, 2)} & matches


def make_question_generator(seed):
    """Return a function that fills a seeded question template with random values, consistently or per occurrence."""
    rng = random.Random(seed)
    slots = [*rng.choices("ABxyu", k=rng.randint(2, 9)), "A", "A", "x", "x"]
    words = corpus.words(f"question {seed}", 40) + "the of has and".split() * 4
    rng.shuffle(slots)
    template = [
        part for slot in slots for part in (*rng.sample(words, seed % 4 + 1), slot)
    ]
    names = [
        "Zel",
        "Bo Tarn",
        "Dr. Ilse Marun",
        "Cy",
        "Orvia",
        "Tem Lun",
        "Ana",
        "Miles Ode",
        "Di",
        "Eve",
        "Kel",
    ]
    numbers = [*map(str, range(20, 29)), "3.5", "two hundred", "sixty-six"]
    choices = {
        "A": names,
        "B": names,
        "x": numbers,
        "y": numbers,
        "u": ["km", "hours", "kg", "dollars"],
    }

    def generate(is_consistent=True):
        sampled = [
            *rng.sample(names, 2),
            *rng.sample(numbers, 2),
            rng.choice(choices["u"]),
        ]
        allowed = (
            {slot: [value] for slot, value in zip(choices, sampled)}
            if is_consistent
            else choices
        )
        return (
            " ".join(rng.choice(allowed.get(part, [part])) for part in template)
            + " then?"
        )

    return generate


def test_random_variants_match_brute_force_and_adding_items_never_unflags_documents(
    spark,
):
    generators = [make_question_generator(seed) for seed in range(40)]
    items = [generate().replace("Miles", "Milo") for generate in generators]
    variants = [
        transform(generate())
        for generate in generators
        for transform in CASE_TRANSFORMS
    ]
    borderline = [
        text
        for generate in generators
        for text in (
            generate(is_consistent=False),
            generate()[20:],
            generate()[:-25].lower(),
        )
    ]
    unrelated = [make_question_generator(seed)() for seed in range(100, 200)]
    texts = [*map(in_prose, variants + borderline + unrelated)]

    matches = get_flagged_ids(spark, texts, items)
    assert matches == plain_templates.contaminated(texts, items)
    assert {(doc_id, doc_id // 3) for doc_id in range(len(variants))} <= matches
    assert max(matches)[0] < len(variants + borderline)

    similar_items = [generate(is_consistent=False) for generate in generators]
    assert {doc_id for doc_id, _ in matches} <= {
        doc_id for doc_id, _ in get_flagged_ids(spark, texts, similar_items + items)
    }

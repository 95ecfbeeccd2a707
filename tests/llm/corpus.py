"""Small synthetic corpora for the tests."""

import os
import random

# The schema has the standard document columns, plus extras whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "digest",
    "size",
    "n_words",
    "Kept",
    "added",
    "_salt",
    "_place",
    "_other_key_0",
    "a.b",
]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count=120):
    """Generate sentences with stop words, capitalization and line breaks."""
    rng = random.Random(f"prose {seed}")
    text = ""
    starts_sentence = True
    for word in words(seed, count):
        word = rng.choice("the of and to in is".split()) if rng.random() < 0.3 else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        text = text + (word.capitalize() if starts_sentence else word) + separator
        starts_sentence = "." in separator
    return text.rstrip()


def make_low_quality_text(seed, count=120):
    """Generate one of four kinds of low-quality text, selected by the seed."""
    base_words = words(seed, count)
    variants = [
        " ".join(word + "#*$%&"[i % 5] * 3 for i, word in enumerate(base_words)),
        " ".join(f"{word.upper()}!!" for word in base_words),
        " | ".join(base_words),
        " ".join(word for word in base_words[:4] for _ in range(count // 4)),
    ]
    return variants[seed % 4]


def make_edge_case_rows():
    """Return (id, text) pairs with nulls, empty and very long texts, unusual whitespace, and duplicate ids and rows."""
    passage = prose("passage", 60)
    long_text = prose("long", 30_000)
    return [
        (-5, prose(1)),
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "one"),
        (4, "ONE"),
        (5, f"{prose(5)}\n{passage}"),
        (6, f"{passage}\r\n{prose(6)}\n{passage}\n"),
        (6, f"{passage}\r\n{prose(6)}\n{passage}\n"),
        (7, prose(7)),
        (7, prose(1) + " more"),
        (8, prose(1).upper()),
        (9, "a b c\x1cd\x85e \x00 📎 İΣ é <|endoftext|> <s> 李明 " * 5),
        (10, long_text),
        (11, long_text[:90_000] + " changed " + long_text[90_000:]),
        (12, "x" * 70_000),
        (13, "la " * 400),
        (14, "la " * 30),
        (15, None),
        (None, prose(7)),
        (None, prose("nameless")),
        (None, None),
        (2**62, prose(1)),
    ]


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (
            doc_id,
            text,
            None if len(text or "") % 5 == 0 else "en",
            *(source or [[None, "a", "b"][len(text or "") % 3]]),
        )
        + tuple(CONFLICTING_COLUMNS)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, SCHEMA).coalesce(n_partitions)

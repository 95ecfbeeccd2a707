"""Test that only strings that decoding could change are sent to Python. All test strings are synthetic."""

import re
import sys
import unicodedata

import pyarrow.compute as pc

from sparkrefine.functions import decoding
from tests.support.frames import evaluate_expression


def test_accents_quotes_and_standalone_symbols_bypass_python_udf(spark, monkeypatch):
    def fake_decoder(texts):
        return pc.utf8_upper(texts)

    monkeypatch.setattr(decoding, "_WEB_TEXT", fake_decoder)
    monkeypatch.setattr(decoding, "_decoder", lambda *_: fake_decoder)
    passthrough, needs_decoding = ["Zélia O’Vorn & Иван – 李明 paid 5% of €9"], [
        "é a",
        "\xa0a",
        "𝐀 a",
        "é &amp a",
        "&#65; a",
    ]
    for decode in decoding.web_text, decoding.plain_prose:
        assert evaluate_expression(spark, decode, passthrough + needs_decoding) == [
            *passthrough,
            *map(str.upper, needs_decoding),
        ]


def test_passthrough_characters_are_stable_under_normalization():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pairs = (
        parts
        for parts in map(str.split, map(unicodedata.decomposition, all_chars))
        if len(parts) == 2
    )
    composing_chars = {
        chr(int(second, 16)) for first, second in pairs if not first.startswith("<")
    }
    for char in re.findall(f"[{decoding._SETTLED}]", all_chars):
        assert (
            unicodedata.is_normalized("NFKC", char)
            and not unicodedata.combining(char)
            and char not in composing_chars
        )

"""Brute-force template matching: align every benchmark item, from each of its positions, at every word of every text."""

import re
import string
from types import SimpleNamespace

from sparkrefine.llm.templates import (
    NUMBER_WORDS,
    SENTENCE_STARTERS,
    PRONOUNS,
    TITLES,
    UNIT_NAMES,
    UNIT_SYMBOLS,
)
from tests.llm.plain import word_ngrams
from tests.support.plain_results import group_by_key


def _normalize_word(word):
    if re.fullmatch(r"\d[\d.,:/]*", word) or set(word.split("-")) <= set(NUMBER_WORDS):
        return "<number>"
    if word in UNIT_SYMBOLS or word.removesuffix("s") in UNIT_NAMES:
        return "<unit>"
    return "<pronoun>" if word in PRONOUNS else word


def _tokenize(text, is_item=False):
    tokens = []
    for raw in text.split():
        if stripped := raw.strip(string.punctuation):
            word = stripped.casefold()
            capital = stripped[0].isupper() and not stripped.isupper()
            symbol = (
                "<name>"
                if is_item
                and capital
                and _normalize_word(word) == word not in SENTENCE_STARTERS
                else _normalize_word(word)
            )
            should_merge = (
                tokens
                and tokens[-1].runs_on
                and tokens[-1].symbol == symbol in ("<name>", "<number>")
            )
            words = (*(tokens.pop().words if should_merge else ()), word)
            runs_on = raw.endswith(stripped) or word in TITLES
            tokens.append(
                SimpleNamespace(
                    symbol=symbol, words=words, capital=capital, runs_on=runs_on
                )
            )
    return tokens


def _enumerate_alignments(template, tokens, template_pos, text_pos):
    """Yield every maximal alignment from the given positions, as (template token, matched text tokens) pairs."""
    extended = False
    for size in range(1, 7) if template_pos < len(template) else []:
        span, symbol = tokens[text_pos : text_pos + size], template[template_pos].symbol
        is_name = (
            all(
                t.symbol not in ("<number>", "<pronoun>", *SENTENCE_STARTERS)
                for t in span
            )
            and symbol == "<name>"
        )
        is_match = (
            is_name
            and all(t.runs_on for t in span[:-1])
            or [t.symbol for t in span] == [symbol]
        )
        if len(span) < size or not is_match:
            break
        extended = True
        yield from (
            [(template[template_pos], span), *rest]
            for rest in _enumerate_alignments(
                template, tokens, template_pos + 1, text_pos + size
            )
        )
    if not extended:
        yield []


def _is_consistent(pairs):
    slots = [
        (token.words, span)
        for token, span in pairs
        if token.symbol in ("<name>", "<number>", "<unit>")
    ]
    return len(dict(slots)) >= 0.9 * len(
        {(value, *(t.words for t in span)) for value, span in slots}
    )


def _is_template_instance(template, tokens):
    """Check for a match, assuming the item starts with a word, has five non-name tokens and occurs at most once."""
    name_mask = [token.symbol == "<name>" for token in template]
    positions = group_by_key(
        (token.symbol, template_pos) for template_pos, token in enumerate(template)
    )
    starts = sorted(
        (template_pos, text_pos)
        for text_pos, token in enumerate(tokens)
        for template_pos in positions.get(token.symbol, [])
    )
    alignments = [
        (pairs, *start)
        for start in starts
        for pairs in _enumerate_alignments(template, tokens, *start)
    ]

    def score_alignment(alignment):
        confident_lengths = [
            len(span)
            for token, span in alignment[0]
            if token.symbol != "<name>" or span[-1].capital
        ]
        return len(alignment[0]), sum(confident_lengths)

    pairs, template_pos, text_pos = max(
        alignments, key=score_alignment, default=([], 0, 0)
    )
    if (
        pairs
        and pairs[-1][0].symbol == "<name>"
        and not all(token.capital for token in pairs[-1][1])
    ):
        pairs.pop()
    name_start = text_pos
    for token in reversed(
        tokens[:text_pos] if template_pos and name_mask[template_pos - 1] else []
    ):
        if not token.capital or (name_start < text_pos and not token.runs_on):
            break
        name_start -= 1
    pairs += [(template[template_pos - 1], tokens[name_start:text_pos])] * (
        name_start < text_pos
    )
    non_names = [token.symbol for token, _ in pairs if token.symbol != "<name>"]
    is_long = (
        len(non_names) >= 10
        and sum(not symbol.startswith("<") for symbol in non_names) >= 5
    )
    return (is_long or len(non_names) == name_mask.count(False)) and _is_consistent(
        pairs
    )


def contaminated(texts, items):
    """Return the (text index, item index) pairs where the text contains a passage of the item."""
    tokenized_texts = [*map(_tokenize, texts)]
    templates = [_tokenize(item, is_item=True) for item in items]
    matches = set()
    for item_index, template in enumerate(templates):
        words = [word for token in template for word in token.words]
        width = min(len(words), 10)
        for text_index, tokens in enumerate(tokenized_texts):
            text_ngrams = word_ngrams(
                [word for token in tokens for word in token.words], width
            )
            if set(word_ngrams(words, width)) & set(
                text_ngrams
            ) or _is_template_instance(template, tokens):
                matches.add((text_index, item_index))
    return matches

"""Brute-force, pure-Python reference implementations of the text processing rules."""

import hashlib
import html
import unicodedata
from datetime import date
from fractions import Fraction
from itertools import groupby
from math import floor
from string import ascii_letters, ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import regex

# Keywords that indicate a role, and abbreviations that must not be matched as initials.
ROLE_WORDS = [
    "partner",
    "partners",
    "associate",
    "associates",
    "counsel",
    "led by",
    "team",
    "director",
    "directors",
]
STOP_WORDS = (
    "PC GMBH BV NV SPL PLC LLP LLC INC SA SAS AIIB US UAE UK USA ESG IPO".split()
)

WHITESPACE = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
)
TITLES = {"Mr", "Mrs", "Ms", "Dr", "Prof", "St", *ascii_letters}

_LOWERCASE_LETTERS = ascii_lowercase + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_NAME_WORD_PATTERN = f"([A-Z][{_LOWERCASE_LETTERS}'-]+)"
_WHITESPACE_PATTERN = f"[{WHITESPACE}]"
NICKNAME_PATTERN = regex.compile(
    rf"{_NAME_WORD_PATTERN}{_WHITESPACE_PATTERN}*\({_WHITESPACE_PATTERN}*([{ascii_letters}.]{{1,10}}){_WHITESPACE_PATTERN}*\){_WHITESPACE_PATTERN}+{_NAME_WORD_PATTERN}"
)
INITIALS_PATTERN = regex.compile(
    f"([A-Z]{{2,4}}){_WHITESPACE_PATTERN}+([A-Z][{_LOWERCASE_LETTERS}][A-Z{_LOWERCASE_LETTERS}'-]+)"
)


def hash_fields(*fields):
    return hashlib.sha256(
        "||".join("" if field is None else str(field) for field in fields).encode()
    ).hexdigest()


def tail(path):
    return path and path.rpartition("/")[2]


def unescape_and_normalize(text, form):
    return unicodedata.normalize(form, html.unescape(text))


def decoded(text):
    return text and unescape_and_normalize(
        unescape_and_normalize(unquote(text), "NFC"), "NFKC"
    )


def decode_list(texts):
    return [decoded(text) for text in texts or []]


def label(text):
    valid_chars = (
        c
        for c in text or ""
        if unicodedata.category(c)[0] in "LM" or c.isdecimal() or c in "_" + WHITESPACE
    )
    return text and "".join(valid_chars).strip(WHITESPACE).lower()


def key_of(name):
    if name is None:
        return None
    unaccented = "".join(
        c
        for c in unescape_and_normalize(name, "NFD")
        if unicodedata.category(c) != "Mn" and c not in "'’`"
    )
    return " ".join(
        "".join(run)
        for is_word, run in groupby(unaccented.lower(), ascii_lowercase.__contains__)
        if is_word
    )


def parse_date(text):
    match = regex.fullmatch(r"([0-9]{4})-([0-9][0-9]?)-([0-9][0-9]?)", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def flatten_whitespace(text):
    if text is None:
        return None
    text = regex.sub(
        f"-{_WHITESPACE_PATTERN}+",
        lambda match: "" if "\n" in match[0] else match[0],
        text,
    )
    runs = ("".join(run) for _, run in groupby(text.replace("\r\n", "\n")))
    text = "".join(". " if run.startswith("\n\n") else run for run in runs)
    segments = groupby(text, " \t\n\xa0".__contains__)
    return "".join(
        " " if is_blank else "".join(run) for is_blank, run in segments
    ).strip(WHITESPACE)


def prepared(text):
    flattened = flatten_whitespace(text)
    skip_decoding = flattened is None or (
        flattened.isascii() and not regex.search("&[#[:alnum:]]+;", flattened)
    )
    return flattened if skip_decoding else unescape_and_normalize(flattened, "NFKC")


def _is_word_char(text, index):
    return 0 <= index < len(text) and (text[index].isalnum() or text[index] == "_")


def _is_word_boundary(text, index):
    return _is_word_char(text, index - 1) != _is_word_char(text, index)


def _ends_sentence(text, index):
    if text[index] not in ".!?;" or text[index + 1 : index + 2] not in WHITESPACE:
        return text[index] == "\n"
    start = index
    while _is_word_char(text, start - 1):
        start -= 1
    return text[index] != "." or text[start:index] not in TITLES


def sentences(text):
    """Split text into (offset, sentence) pairs."""
    text = text or ""
    boundaries = [
        0,
        *(index + 1 for index in range(len(text)) if _ends_sentence(text, index)),
        len(text),
    ]
    segments = (
        (end, text[start:end].lstrip(WHITESPACE))
        for start, end in zip(boundaries, boundaries[1:])
    )
    return [
        (end - len(segment), segment.rstrip(WHITESPACE))
        for end, segment in segments
        if segment
    ]


def has_role(text):
    spans = (
        match.span()
        for word in ROLE_WORDS
        for match in regex.finditer(f"(?i){word}", text)
    )
    return any(
        not _is_word_char(text, start - 1) and not _is_word_char(text, end)
        for start, end in spans
    )


def _find_longest_matches(pattern, sentence):
    previous_end = 0
    for start, character in enumerate(sentence):
        if (
            start >= previous_end
            and character in ascii_uppercase
            and _is_word_boundary(sentence, start)
        ):
            greedy_match = pattern.match(sentence, start)
            for end in range(greedy_match.end() if greedy_match else start, start, -1):
                match = _is_word_boundary(sentence, end) and pattern.fullmatch(
                    sentence, start, end
                )
                if match:
                    previous_end = end
                    yield start, match.groups()
                    break


def nicknames(sentence):
    """Return the offset and the three name variants of each nickname match."""
    matches = (
        (offset, first, nick.replace(".", ""), last)
        for offset, (first, nick, last) in _find_longest_matches(
            NICKNAME_PATTERN, sentence
        )
    )
    return [
        (
            offset,
            (f"{first} ({nick}) {last}", f"{nick.upper()} {last}", f"{first} {last}"),
        )
        for offset, first, nick, last in matches
    ]


def initials(sentence):
    """Return the offset and the mention text of each initials match."""
    return [
        (offset, " ".join(parts))
        for offset, parts in _find_longest_matches(INITIALS_PATTERN, sentence)
        if parts[0] not in STOP_WORDS
    ]


def find_in_role_sentences(rule, text):
    return [
        (start + offset, match)
        for start, sentence in sentences(text)
        if has_role(sentence)
        for offset, match in rule(sentence)
    ]


def is_valid(text, span):
    offsets = span and (span["start_char"], span["end_char"])
    return bool(
        text
        and offsets
        and None not in offsets
        and 0 <= offsets[0] < offsets[1] <= len(text)
    )


def get_person_spans(text, spans):
    return sorted(
        (s["start_char"], s["end_char"])
        for s in spans or []
        if is_valid(text, s) and s["label"] == "PERSON"
    )


def people(text, spans=None):
    annotated_names = (
        text[start:end].strip(WHITESPACE)
        for start, end in get_person_spans(text, spans)
    )
    candidates = [name for name in annotated_names if " " in name]
    for sentence in filter(has_role, (sentence for _, sentence in sentences(text))):
        candidates += [name for _, variants in nicknames(sentence) for name in variants]
        candidates += [name for _, name in initials(sentence)]
    alias_map = {
        alias.lower(): full_name
        for _, (full_name, *aliases) in find_in_role_sentences(nicknames, text)
        for alias in aliases
    }
    unique_names = {}
    for name in (
        alias_map.get(candidate.lower(), candidate) for candidate in candidates
    ):
        unique_names.setdefault(
            tuple(regex.findall(f"[^{WHITESPACE}]+", name.replace("’", "'").lower())),
            name,
        )
    return list(unique_names.values())


def shape(name):
    n_tokens = len(regex.findall(f"[^{WHITESPACE}]+", name))
    n_penalties = any(map(str.isdecimal, name)) + ("&" in name)
    return Fraction((45 if n_tokens > 4 else 70) - 20 * n_penalties, 100) * (
        n_tokens > 1
    )


def confidence(name):
    thousandths = 600 + 350 * shape(name) + 50 * set("()").issubset(name)
    return floor(thousandths + Fraction(1, 2)) / 1000 if " " in name else None


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]

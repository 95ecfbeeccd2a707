"""Brute-force reference implementations that compute the operators' expected output from (id, text) pairs."""

import hashlib
import math
import re
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm.corpus import vocabulary

WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def _make_duplicate_check(rows, extract_keys):
    ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in extract_keys(text) if doc_id is not None else []:
            ids_by_key[key].append(doc_id)
    min_id_by_key = {key: min(ids) for key, ids in ids_by_key.items()}
    return lambda key, doc_id: doc_id is not None and min_id_by_key[key] < doc_id


def remove_duplicate_passages(rows, width):
    is_duplicate = _make_duplicate_check(
        rows, lambda text: word_ngrams(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if is_duplicate(ngram, doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        spans = zip(
            sorted(i for i in removed if i - 1 not in removed),
            sorted(i + 1 for i in removed if i + 1 not in removed),
        )
        yield doc_id, " ".join(w for i, w in enumerate(words) if i not in removed), len(
            words
        ), len(removed), list(spans)


def remove_duplicate_lines(rows, min_chars=10):
    def line_keys(text):
        return [
            line.strip(WHITESPACE).translate(ASCII_LOWER_TABLE)
            for line in (text or "").split("\n")
        ]

    is_duplicate = _make_duplicate_check(rows, line_keys)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line, key in zip(lines, line_keys(text))
            if len(key) < min_chars or not is_duplicate(key, doc_id)
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(retained)


def find_connected_components(sets, percent):
    """Return the indices in each set's connected component, linking sets with Jaccard similarity >= ``percent``%."""
    components = [{index} for index in range(len(sets))]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= percent * (len(a) + len(b) - overlap)
            and components[i] is not components[j]
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def shingle_sets(rows, width):
    tokenized_docs = [
        split_words((text or "").translate(ASCII_LOWER_TABLE)) for _, text in rows
    ]
    return [
        set(word_ngrams(words, min(width, len(words))) if words else [])
        for words in tokenized_docs
    ]


def link_counts(rows, width=5, percent=75):
    sets = shingle_sets(rows, width)
    for (doc_id, _), a in zip(rows, sets):
        yield doc_id, (
            sum(100 * len(a & b) >= percent * len(a | b) for b in sets) - 1 if a else 0
        )


def near_duplicate_groups(rows, width=5, percent=75):
    sets = shingle_sets(rows, width)
    for (doc_id, _), shingles, component in zip(
        rows, sets, find_connected_components(sets, percent)
    ):
        yield doc_id, len(shingles), min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated = {
        i + offset
        for i, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    has_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        has_failed,
    )


def source_targets(sizes, weights, total_share, max_epochs):
    targets, remaining = {}, total_share * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, unassigned))
            for source in unassigned
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets, remaining = targets | (capped or shares), remaining - sum(
            capped.values()
        )
    return targets


def _sampling_key(doc_id, text):
    """Compute the weighted sampling key, mirroring Spark's xxhash64: start at 42, then seed each hash with the last."""
    hash_value = 42
    for data in (
        struct.pack("<i", 0),
        struct.pack("<q", doc_id),
        struct.pack("<Q", xxh64_intdigest(text.encode(), 42)),
    ):
        hash_value = xxh64_intdigest(data, hash_value)
    n_prose_chars = sum(
        character in WHITESPACE or unicodedata.category(character)[0] in "LM"
        for character in text
    )
    return -math.log(((hash_value >> 12) + 0.5) / 2**52) / max(
        n_prose_chars / max(len(text), 1), 1e-6
    )


def source_mix(rows):
    """Yield (id, size, source size, target, sampled words) for (id, text, source) rows, using weights 3, 1 and 2."""
    docs_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        docs_by_source[source].append(
            (_sampling_key(doc_id, text or ""), doc_id, len(split_words(text)))
        )
    sizes = {
        source: sum(size for *_, size in docs)
        for source, docs in docs_by_source.items()
    }
    weights = {
        s: [3, 1, 2][i % 3]
        for i, s in enumerate(sorted(docs_by_source, key=lambda s: (s is None, s)))
    }
    for source, target in source_targets(sizes, weights, 1.5, 2).items():
        epochs, budget = divmod(target, sizes[source] or 1)
        for _, doc_id, size in sorted(docs_by_source[source]):
            yield doc_id, size, sizes[source], float(target), size * int(
                epochs + (size / 2 < budget)
            )
            budget -= size


def compute_posteriors(all_votes):
    """Compute the label model's posterior for each document by expectation-maximisation over individual documents."""
    pseudocounts = {-1: 0.02, 0: 0.38, 1: 0.6}
    n_rules = len(all_votes[0])
    posteriors = [max(1 - votes.count(-1) / 2, 0) for votes in all_votes]
    delta = 1
    while delta > 1e-11:
        n_good = sum(posteriors)
        good_counts = Counter()
        bad_counts = Counter()
        for votes, posterior in zip(all_votes, posteriors):
            good_counts.update(dict.fromkeys(enumerate(votes), posterior))
            bad_counts.update(dict.fromkeys(enumerate(votes), 1 - posterior))
        ratios = {}
        for rule, vote in product(range(n_rules), pseudocounts):
            likelihood_good = (good_counts[rule, vote] + pseudocounts[vote]) / (
                n_good + 1
            )
            likelihood_bad = (bad_counts[rule, vote] + pseudocounts[-vote]) / (
                len(posteriors) - n_good + 1
            )
            ratios[rule, vote] = (min if vote < 0 else max)(
                likelihood_good / likelihood_bad, 1
            )
        prior_odds = max((n_good + 1) / (len(posteriors) - n_good + 1), 1)
        updated = [
            1 - 1 / (1 + prior_odds * math.prod(map(ratios.get, enumerate(votes))))
            for votes in all_votes
        ]
        posteriors, delta = updated, math.dist(updated, posteriors)
    return posteriors


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary(name)).encode
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_export_index(rows):
    encode = load_reference_encoder("word_bpe_49k.json")
    offset = 0
    for doc_id, text in sorted(rows):
        token_ids = np.array(encode(text) + [1], "<u4")
        yield doc_id, offset, len(token_ids), zlib.crc32(token_ids)
        offset += len(token_ids)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_chat_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages = [row[2:] for row in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256_hex(loss_text)

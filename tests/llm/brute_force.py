"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict

from tests.llm.made_up import ascii_lower, split_words

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(pii_type, match):
    digits = [int(char) for char in match if char.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return {
        "email": True,
        "ip": pii_type == "ip" and all(int(octet) <= 255 for octet in match.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[pii_type]


def find_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(pii_type, match[0])
    ]


def remove_repeats_brute_force(rows, window):
    tokenized = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized, ngrams_by_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def find_contamination_brute_force(rows, items, ngram_size=10):
    def tokenize(text):
        return split_words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids)
        ), bool(matched_positions)

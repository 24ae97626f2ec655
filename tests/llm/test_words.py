"""Tests for vectorised word splitting, checked against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import ascii_lower, split_words
from tillhouse.llm.tasks import slices
from tillhouse.llm.words import NON_ALPHANUMERIC, TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aB é 😀,_\t\n\x0b\x00\x1c9", max_size=30), max_size=6
)


def decode_words(tokenized):
    words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    return [
        words[start:stop] for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(texts, pa.string())
    assert decode_words(TokenizedTexts(column)) == [split_words(text) for text in texts]
    alphanumeric_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert decode_words(TokenizedTexts(column, NON_ALPHANUMERIC, lower=True)) == [
        split_words(ascii_lower(text), alphanumeric_pattern) for text in texts
    ]


@given(st.lists(st.sampled_from("ab"), min_size=9, max_size=80), st.integers(1, 9))
@settings(database=None, deadline=None)
def test_fingerprints_match_only_for_identical_ngrams(letters, n):
    ngrams = [tuple(letters[i : i + n]) for i in range(len(letters) - n + 1)]
    hashes = TokenizedTexts(pa.array([" ".join(letters)])).fingerprints(n)[
        : len(ngrams)
    ]
    shifted_hashes = TokenizedTexts(pa.array(["b c", "\n".join(letters)])).fingerprints(
        n
    )[2:][: len(ngrams)]
    assert hashes.tolist() == shifted_hashes.tolist()
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_slices_preserve_all_rows_in_order():
    texts = ["abc", None, "x" * 50, "", "de", "fgh", None]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in slices(batches, limit=4)]
    assert sum(chunks, []) == texts and len(chunks) > 2

"""Tests for word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from campusworks.llm.words import Words
from tests.llm.brute_force import ascii_lower, split, windows

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é \n", max_size=60) | st.text(max_size=30),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_sliced_array_yields_expected_words_and_consistent_hashes(texts):
    words = Words(
        pa.array(["Some Earlier Row", *texts, "a later row"], pa.string())[1:-1],
        lower=True,
    )
    expected = [split(ascii_lower(text)) for text in texts]
    codes, vocabulary = words.encoded()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [word.decode() for word in vocabulary.take(codes).to_pylist()] == [
        word for doc_words in expected for word in doc_words
    ]

    bigrams = [bigram for doc_words in expected for bigram in windows(doc_words, 2)]
    hashes = words.run_hashes(words.windows(2)[0], 2)
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(np.unique(hashes))
    )

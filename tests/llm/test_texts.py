import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trialveil.llm.arrays import mix64, factorize
from trialveil.llm.texts import ngram_hashes, text_slices, word_hashes

TEXTS = st.lists(st.none() | st.text("abAB é\n\x00", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    column = pa.array(["not part of the slice", *texts], pa.string())[1:]
    hashes = ngram_hashes(word_hashes(column), width)
    words = [(text or "").encode().lower().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in words
    ]
    assert hashes.lengths.tolist() == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), hashes.values.tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_text_slices_do_not_split_oversized_text():
    texts = pa.array(["a" * 10, None, "b" * 1000, "c"])
    assert list(text_slices(texts, 200)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
def test_factorize_matches_numpy_unique(dtype):
    values = mix64(
        np.random.default_rng(0).integers(20_000, size=50_000, dtype="u8")
    ).view(dtype)
    assert all(
        map(np.array_equal, factorize(values), np.unique(values, return_inverse=True))
    )

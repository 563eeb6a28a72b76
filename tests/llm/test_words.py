"""Test word tokenization and fingerprints against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersieve.llm.words import (
    KarpRabin,
    TokenizedTexts,
    dictionary_encode_words,
    text_batch_slices,
)
from tests.llm.corpus import words_of

texts = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\0\x1c\x85\xa0aaaaaaaaabé", max_size=60)
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts)
def test_both_tokenizers_match_reference(docs):
    column = pa.array(["sliced away", *docs], pa.string())[1:]
    expected = [words_of(text) for text in docs]
    all_words = [word for doc_words in expected for word in doc_words]

    tokenized = TokenizedTexts(column)
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.single_spaced()[0].decode() == "".join(
        f"{word} " for word in all_words
    )
    dictionary, indices, bounds = dictionary_encode_words(column)
    assert dictionary.take(indices).to_pylist() == all_words
    assert bounds.tolist() == tokenized.bounds.tolist()


@hypothesis_settings
@given(texts, st.integers(1, 3))
def test_fingerprints_are_equal_iff_ngrams_are_equal(docs, width):
    tokenized = TokenizedTexts(pa.array(docs, pa.string()))
    fingerprints = (
        KarpRabin(tokenized.hashes()).of(tokenized.windows(width)[0], width).tolist()
    )
    word_lists = map(words_of, docs)
    ngrams = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    ]
    pairs = set(zip(ngrams, fingerprints, strict=True))
    assert len(set(ngrams)) == len(set(fingerprints)) == len(pairs)


def test_batches_cover_all_texts_without_splitting_any():
    column = pa.array(["x" * 500, None, "y", "z" * 90, "", "w"])
    assert [(s.start, s.stop) for s in text_batch_slices(column, 200)] == [
        (0, 1),
        (1, 4),
        (4, 6),
    ]

"""Test token counts against brute-force segmentation and the Hugging Face unigram tokenizer."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from ordersieve.llm import queries
from ordersieve.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
    read_pieces,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    table,
    words_of,
)

PIECES = {
    WORD_START: -1.0,
    f"{WORD_START}a": -1.5,
    "a": -1.0,
    "b": -2.0,
    "ab": -3.0,
    "bbb": -1.0,
}
word_sets = st.sets(st.text("abé\U0001f600", min_size=1, max_size=7), min_size=1)
any_piece = st.text("abé", min_size=1, max_size=3)
piece_sets = st.dictionaries(any_piece, st.integers(-4, -1), min_size=1)


def enumerate_segmentations(word, pieces):
    if not word:
        yield 0, 0
        return
    byte_fallback = (1, UNKNOWN_PENALTY - min(pieces.values()), len(word[0].encode()))
    prefix_matches = [
        (len(piece), -score, 1)
        for piece, score in pieces.items()
        if word.startswith(piece)
    ]
    for length, cost, n_tokens in prefix_matches + [byte_fallback] * (
        word[0] not in pieces
    ):
        yield from (
            (cost + c, n_tokens + n)
            for c, n in enumerate_segmentations(word[length:], pieces)
        )


@settings(deadline=None, database=None)
@given(word_sets, piece_sets)
def test_terminal_nodes_store_optimal_segmentation(words, pieces):
    trie = PrefixTrie(pa.array(sorted(words)))
    assert len(trie.parent) == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )
    best = UnigramVocabulary(pieces).forward(trie)[trie.terminals]
    assert best.tolist() == [
        complex(*min(enumerate_segmentations(word, pieces))) for word in sorted(words)
    ]


def test_edge_case_documents(spark):
    cases = [
        (1, None, 0, 0),
        (2, " \n", 0, 0),
        (None, "ab\tabbb", 2, 4),
        (None, "ab\tabbb", 2, 4),
    ]
    cases += [(3, "é", 1, 3), (4, "a " * 3_000_000, 3_000_000, 3_000_000)]
    cases.append((5, "b" * 60_000, 1, 20_001))
    result = count_tokens(
        table(spark, [case[:2] for case in cases]), UnigramVocabulary(PIECES)
    )
    assert collect_row_counts(
        result, "doc_id", "text", "n_words", "n_tokens"
    ) == Counter(cases)
    assert_extra_columns_preserved(result, "n_words")


def test_token_counts_query_matches_reference_tokenizer(spark, small_tables):
    pieces = read_pieces(queries.get_tokenizer_path(queries.TOKEN_COUNT_MODEL_FILE))
    byte_pieces = [(f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)]
    tokenizer = Unigram([("<unk>", 0.0), *byte_pieces, *pieces.items()], 0, True)
    docs = queries.read_table(spark, small_tables, "documents").collect()
    expected = Counter(
        (
            doc.doc_id,
            sum(
                len(tokenizer.tokenize(WORD_START + word))
                for word in words_of(doc.text)
            ),
        )
        for doc in docs
    )
    assert (
        collect_row_counts(
            queries.token_counts(spark, small_tables), "doc_id", "n_tokens"
        )
        == expected
    )


def test_empty_table(spark):
    assert count_tokens(table(spark, []), UnigramVocabulary(PIECES)).collect() == []

"""Test code lengths against a reference PPM coder, and language predictions on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ordersieve.llm import ppm, queries
from ordersieve.llm.language_id import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpus import assert_extra_columns_preserved, collect_row_counts, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the cat sat on the mat and then the other cat sat there", "en"),
    (1, "the cat sat on the mat and then the other cat sat there", "en"),
    (None, "die Katze sitzt auf der Matte, während die andere schläft", "de"),
    (3, "zzz zzz", None),
    (4, None, "fr"),
    (5, "", "es"),
]


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(doc):
        data = b"\xff" * order + doc.encode()
        for i in range(order, len(data)):
            yield [data[i - k : i] for k in range(order, -1, -1)], data[i]

    counts = defaultdict(Counter)
    for contexts, symbol in (
        pair for doc in training_texts for pair in iter_contexts(doc)
    ):
        for context in contexts:
            counts[context][symbol] += 1

    bits = 0.0
    for contexts, symbol in iter_contexts(text):
        excluded = set()
        for freqs in filter(None, map(counts.get, contexts)):
            total = len(freqs) + sum(
                n for byte, n in freqs.items() if byte not in excluded
            )
            bits += math.log2(total / freqs.get(symbol, len(freqs)))
            if symbol in freqs:
                break
            excluded |= set(freqs)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


@pytest.mark.parametrize("order", [0, 3, ppm.MAX_ORDER])
def test_code_lengths_match_reference(spark, order):
    trained_model = train_language_model(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), order=order
    )
    texts = ["the matte cat", "", "t", "während 猫 sat", "die Katze sitzt"]
    corpora = [
        [row[1] for row in TRAINING_ROWS if row[2] == lang] for lang in ("de", "en")
    ]
    expected = [
        [compute_reference_bits(corpus, text, order) for corpus in corpora]
        for text in texts
    ]
    assert list(trained_model.trees) == ["de", "en"]
    np.testing.assert_allclose(trained_model.code_lengths(pa.array(texts)), expected)


def test_pruned_tree_probabilities_sum_to_one(spark):
    pruned_model = train_language_model(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=80
    )
    for context in (b"the", b"at ", b"xyz"):
        ngrams = np.array(
            [int.from_bytes(b"\1" + context + bytes([byte])) for byte in range(256)]
        )
        for tree in pruned_model.trees.values():
            assert len(tree) <= 40
            assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


def test_handles_edge_case_documents(spark, model):
    mostly_german = "the cat " * 2_000 + "die Katze " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3?"),
        *[(None, "the cat")] * 2,
        (4, mostly_german),
    ]
    result = identify_language(table(spark, rows), model)
    assert collect_row_counts(result, "doc_id", "lang_pred") == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (None, "en"), (4, "de")]
    )
    assert result.filter(
        "NOT if(lang_pred = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    ).isEmpty()
    assert_extra_columns_preserved(result, "score")
    filtered_df = filter_by_language_confidence(table(spark, rows), model)
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(rows[3:])
    assert_extra_columns_preserved(filtered_df)


def test_filters_out_text_in_unknown_languages(spark, model):
    # The encoded string is synthetic test data.
    rows = [
        (1, "the other cat"),
        (2, "кошка сидит на ковре"),
        (3, "Qk9HVVM+Pz8/X1pZV1ZV=="),
    ]
    docs = table(spark, rows)
    assert identify_language(docs, model).filter("score < 0.5").isEmpty()
    assert collect_row_counts(filter_by_language_confidence(docs, model), "doc_id") == {
        (1,): 1
    }
    assert (
        filter_by_language_confidence(docs, model, max_bits_per_byte=math.inf).count()
        == 3
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [(1, "abc", "y"), (2, "abc", "x")], LABELLED_SCHEMA)
    )
    result = identify_language(table(spark, [(1, "cab")]), tied_model).first()
    assert (result.lang_pred, result.score) == ("x", 0.5)


def test_empty_tables(spark, model):
    assert identify_language(table(spark, []), model).collect() == []
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "words"), (2, "42")])
    assert collect_row_counts(identify_language(docs, empty_model), "lang_pred") == {
        ("und",): 2
    }
    assert collect_row_counts(
        filter_by_language_confidence(docs, empty_model), "doc_id"
    ) == {(1,): 1}


def test_held_out_accuracy(spark, large_tables):
    labels = queries.read_table(spark, large_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.language_id(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97

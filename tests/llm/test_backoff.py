"""Test n-gram backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from ordersieve.llm import arrays, backoff
from ordersieve.llm.backoff import count_ngrams, score_documents
from ordersieve.llm.tables import grouped_evenly
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_words,
    table,
    words_of,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((i, " ".join(generate_words(i, i % 30, vocabulary=12))) for i in range(10, 70)),
    *[(None, "w1 w2 w3 twin row")] * 2,
    (99, " ".join(generate_words(1, 40_000, vocabulary=300))),
]


def counted(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def compute_reference_scores(text, get_count, order):
    def score(ngram):
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = tuple(words_of(text))
    total = sum(
        math.log10(score(words[max(0, i - order + 1) : i + 1]))
        for i in range(len(words))
    )
    n_unknown = sum(not get_count((word,)) for word in words)
    return len(words), n_unknown, total, 10 ** (-total / len(words)) if words else None


def approx_scores(row):
    return pytest.approx((row.n_words, row.n_unknown, row.log10_score, row.perplexity))


def test_scores_match_reference_when_trained_on_subset(spark):
    training_rows = ROWS[:40]
    model = count_ngrams(table(spark, training_rows), order=4)
    result = score_documents(table(spark, ROWS), model, block_bytes=500)
    counts = counted([text for _, text in training_rows], 4)
    scored_rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(ROWS)
    for row in scored_rows:
        assert compute_reference_scores(
            row.text, counts.__getitem__, 4
        ) == approx_scores(row)
    assert_extra_columns_preserved(result, "n_words")


def test_leave_one_out_scores_are_unaffected_by_singleton_pruning(spark):
    docs = table(spark, ROWS)
    counts = counted([text for _, text in ROWS], 3)
    for row in score_documents(
        docs, count_ngrams(docs, min_count=2), leave_out=True
    ).collect():
        doc_counts = counted([row.text], 3)
        assert compute_reference_scores(
            row.text, lambda g, doc_counts=doc_counts: counts[g] - doc_counts[g], 3
        ) == approx_scores(row)


def test_ngrams_are_shuffled_in_batches(spark, monkeypatch):
    row_counts, dtypes = [], set()

    def spy_grouped_evenly(df, number, tasks):
        row_counts.append(df.count())
        dtypes.update(dtype for _, dtype in df.dtypes)
        return grouped_evenly(df, number, tasks)

    monkeypatch.setattr(backoff, "grouped_evenly", spy_grouped_evenly)
    docs = table(spark, [(i, " ".join(generate_words(i, 2000))) for i in range(3)])
    score_documents(docs, count_ngrams(docs, order=2))
    assert max(row_counts) <= 16
    assert dtypes == {"int", "binary"}


def test_min_count_prunes_rare_ngrams_but_preserves_word_count(spark):
    model = count_ngrams(
        table(spark, [(1, "a b a b c"), (2, "a d")]), order=2, min_count=2
    )
    assert model.n_words == 7
    assert [sorted(count for _, count in df.collect()) for df in model.tables] == [
        [2, 3],
        [2],
    ]


@pytest.mark.parametrize("copies", [(1 << 30) - 1, 1 << 40])
def test_large_ngram_counts_stay_exact(spark, copies):
    docs = table(spark, [(1, "a a a b")])
    base_model = count_ngrams(docs, order=2)
    tables = [df.withColumn("count", df["count"] * copies) for df in base_model.tables]
    model = base_model._replace(tables=tables, n_words=base_model.n_words * copies)
    row = score_documents(docs, model, leave_out=True).first()
    counts = counted([row.text], 2)
    assert compute_reference_scores(
        row.text, lambda g: counts[g] * (copies - 1), 2
    ) == approx_scores(row)


@pytest.mark.parametrize("spread", [3, 5000, 1 << 62])
@pytest.mark.parametrize("size", [0, 1, 1024, 3000])
def test_hash_sort_is_stable_across_value_ranges(size, spread):
    hashes = np.random.default_rng(size).integers(-spread, spread, size)
    sorted_hashes, order = arrays.sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes)
    assert order.tolist() == sorted(range(size), key=hashes.__getitem__)


def test_empty_tables(spark):
    empty_model = count_ngrams(table(spark, []), order=2)
    assert score_documents(table(spark, []), empty_model).collect() == []
    row = score_documents(table(spark, [(1, "a b")]), empty_model).first()
    assert (2, 2, 3 * math.log10(0.4), 0.4**-1.5) == approx_scores(row)

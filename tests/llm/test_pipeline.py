"""Test each corpus pipeline stage with a targeted case, and the pipeline end to end."""

import pytest

import corpus_pipeline
from ordersieve.llm.tables import materialize_table
from ordersieve.sources.inputs import inline_rows, input_path
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    table,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_words(1, 20)
PASSAGE = generate_words(2, 60)
ARTICLE = generate_words(3, 400)
TEXTS = [
    (1, " ".join(generate_words(4, 30_000))),
    (2, None),
    (3, "1 + 1 = 2"),
    (4, " ".join(ARTICLE)),
    (4, " ".join(ARTICLE)),
    (5, apply_random_edits(ARTICLE, 1, 2)),
    (6, " ".join(generate_words(5, 50) + PASSAGE)),
    (7, " ".join(PASSAGE)),
    (8, " ".join(generate_words(6, 50) + ITEM[10:] + ITEM[:10])),
    (9, ""),
]
ROWS = [(i, text, "en", "web", text and len(text) or 0) for i, text in TEXTS]
ROWS.append((None, "w1  w2\n", None, None, None))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = inline_rows(
        spark, [(1, " ".join(ITEM))], "item_id long, text string"
    )
    benchmark_df.write.parquet(input_path(data_dir, "benchmark"))
    table(spark, [], SCHEMA).write.parquet(input_path(data_dir, "documents"))
    return data_dir


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    docs = input_df = table(spark, ROWS, SCHEMA)
    doc_ids, outputs = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize_table(stage(spark, docs, corpus))
        doc_ids[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )

    assert doc_ids["language_id"] == [0, 1, 4, 4, 5, 6, 7, 8]
    assert doc_ids["near_dedup"] == [0, 1, 4, 6, 7, 8]
    assert doc_ids["substring_dedup"] == [0, 1, 4, 6, 8]
    assert doc_ids["decontamination"] == sorted(set(doc_ids["packing"])) == [0, 1, 4, 6]
    clean_df = outputs["decontamination"]
    assert clean_df.dtypes == input_df.dtypes
    assert_extra_columns_preserved(clean_df)
    deduplicated_text = " ".join(generate_words(5, 50)) + " "
    changed_rows = {row[:5] for row in clean_df.collect()} - set(ROWS)
    assert changed_rows == {(6, deduplicated_text, "en", "web", len(deduplicated_text))}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [0, 3, 3]),
        ("near_dedup", [0, 1, 2, 3]),
        ("substring_dedup", [0, 1, 2, 3, 3]),
        ("decontamination", [0, 1, 2, 3, 3]),
        ("packing", [0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, corpus, name, kept
):
    rows = [
        (None, "no id", None, None, None),
        (1, None, "en", "web", 0),
        (2, "", "en", "web", 0),
    ]
    rows += [(3, "twin row", "en", "web", 8)] * 2
    result = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, rows, SCHEMA), corpus
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == kept
    assert name == "packing" or {row[:5] for row in result} <= set(rows)


def test_pipeline_handles_empty_corpus(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert packed_df.collect() == []
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)

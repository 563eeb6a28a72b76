"""Compression-based language identification: predict the language with the shortest code length.

Each language has a PPM context tree. Training is a single aggregation over all labelled text, and
prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm import arrays, ppm, words
from ordersieve.llm.tables import materialize_table, with_text_metrics
from ordersieve.operators.lookup import lookup_join
from ordersieve.sources.scratch import temporary_folder

UNDETERMINED = "und"
# Keep batches small, since every byte of text expands to an eight-byte n-gram.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ppm.ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        ngrams, offsets = ppm.extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        ngram_bits = (
            tree.code_lengths(distinct_ngrams, self.order)
            for tree in self.trees.values()
        )
        return np.column_stack(
            [arrays.list_sums(bits[indices], offsets) for bits in ngram_bits]
        )

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the `lang_pred`, `score` and `bits_per_byte` columns for `identify_language`."""
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_identifiable = has_letter.to_numpy(zero_copy_only=False) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        labels = pa.array([UNDETERMINED, *self.trees])
        return [
            labels.take(np.where(is_identifiable, 1 + bits.argmin(axis=1), 0)),
            pa.array(np.where(is_identifiable, posterior, 0.0)),
            pa.array(
                min_bits / words.text_sizes(texts).clip(min=1), mask=~is_identifiable
            ),
        ]


def _count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each order, highest first."""
    slices = words.text_batch_slices(texts, _BATCH_BYTES)
    partial_counts = [
        arrays.sum_by_key(ppm.extract_byte_ngrams(texts[batch_slice], order)[0])
        for batch_slice in slices
    ]
    ngrams, counts = (
        np.concatenate(parts) for parts in zip(*partial_counts, strict=True)
    )
    for size in range(order + 1, 0, -1):
        ngrams, counts = arrays.sum_by_key(ppm.last_bytes(ngrams, size), counts)
        yield ngrams, counts


def _keep_top_ngrams(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Filter each language by the lowest count threshold that keeps at most `max_per_language`.

    An n-gram is never more frequent than its suffixes, so this prunes each tree from the leaves.
    """
    count_desc_window = Window.partitionBy("lang").orderBy(F.desc("n"))
    histogram = counts.groupBy("lang", "n").count()
    cumulative = histogram.withColumn("kept", F.sum("count").over(count_desc_window))
    within_limit = cumulative.filter(F.col("kept") <= max_per_language)
    thresholds = within_limit.groupBy("lang").agg(F.min("n").alias("floor"))
    return (
        lookup_join(counts, thresholds, ["lang"], "inner")
        .filter("n >= floor")
        .drop("floor")
    )


def train_language_model(
    labelled: DataFrame, *, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting the byte n-grams in each full `text`, grouped by `lang`.

    Rows with a null language or no text are ignored, and duplicate rows are all counted. Empty
    input gives a model with no languages. `max_grams` caps the model size, at 32 bytes per n-gram.
    If it is exceeded, the budget is split equally across languages and each language's least
    frequent contexts are pruned.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, n in _count_ngrams(texts, order):
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n}
                    )

    valid_docs = labelled.select("lang", "text").dropna()
    partial_counts = valid_docs.mapInArrow(
        count_batches, "lang string, gram long, n long"
    )
    with temporary_folder(labelled.sparkSession, "language-model") as folder:
        counts = materialize_table(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), folder
        )
        if counts.count() > max_grams:
            counts = _keep_top_ngrams(
                counts, max_grams // counts.select("lang").distinct().count()
            )
        table = counts.toArrow()

    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        trees[lang] = ppm.ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` and `bits_per_byte` from the full `text`.

    The prior over languages is uniform, and ties go to the first language by name. Null texts and
    texts with no letters get `und`, a score of 0 and a null `bits_per_byte`, as do all texts if the
    model has no languages. Each row is classified independently, including duplicates.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_text_metrics(docs, model.predict, schema, _BATCH_BYTES)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents, unchanged, whose language is identified with a score of at least `min_score`.

    The score is only relative to the trained languages, so an unseen script or encoded data can
    still score highly. Such texts are dropped if their code length exceeds `max_bits_per_byte`.
    The default drops texts that even the best model expands rather than compresses.

    If the model has no languages, every text containing a letter is kept, to avoid dropping the
    entire corpus.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(
        is_confident & (F.col("bits_per_byte") <= max_bits_per_byte)
    ).select("row.*")

"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the output of the previous stage, and the input table directory. All
stages except the last preserve their input columns, including any extra ones, and every stage
accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.decontamination import drop_contaminated, find_leaks
from ordersieve.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from ordersieve.llm.near_duplicates import drop_near_duplicates
from ordersieve.llm.packing import pack_sequences
from ordersieve.llm.queries import read_table, build_training_chunks
from ordersieve.llm.substring_dedup import remove_duplicate_substrings
from ordersieve.llm.tables import materialize_table, unnest_row
from ordersieve.session import build_session
from ordersieve.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    temporary_folder,
)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in the corpus.

    Documents whose text is null or has no letters are dropped. Unlabeled documents can still pass.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span, and drop documents that have no words left.

    `n_chars` is recomputed for modified text. Other documents are unchanged, including null text.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("text", metadata), min_words=35
    )
    n_chars = F.expr("if(n_removed = 0, row.n_chars, length(text))")
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return unnest_row(filtered_df, text=F.col("text"), n_chars=n_chars)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null text never matches."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token `ids` and packed positions. Null text counts as empty."""
    return pack_sequences(build_training_chunks(docs))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    result_folder = create_scratch_folder(spark, "corpus")
    with temporary_folder(spark, "stages") as stage_folder:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with scratch_scope(spark):
                folder = result_folder if stage_number == len(STAGES) else stage_folder
                docs = materialize_table(stage(spark, docs, sf_dir), folder)
    return docs


def main() -> None:
    """Run the pipeline in a dedicated Spark session and write the result as Parquet."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on a full input table with production settings.

The input folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html), `embeddings` (vec_id, embedding) and `benchmark` (item_id, text), each as `<name>.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm import backoff, neighbours, packing, warc
from ordersieve.llm.aliases import infer_redirects, extract_html_aliases
from ordersieve.llm.decontamination import build_contamination_report, find_leaks
from ordersieve.llm.language_id import identify_language, train_language_model
from ordersieve.llm.near_duplicates import find_near_duplicate_clusters
from ordersieve.llm.substring_dedup import remove_duplicate_substrings
from ordersieve.llm.token_counts import UnigramVocabulary, count_tokens, read_pieces
from ordersieve.llm.url_filter import RULES_SCHEMA, apply_url_rules
from ordersieve.sources.inputs import inline_rows, input_path
from ordersieve.sources.scratch import create_scratch_folder, temporary_folder

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
TOKEN_COUNT_MODEL_FILE = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(input_path(folder, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents for training into chunks of `ids`, each with an `ids_crc32` checksum."""
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT *, CASE WHEN strlen(html) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, NULL::VARCHAR AS error
FROM ranked"""


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_path = f"{create_scratch_folder(spark, 'crawl')}/archives"
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    return warc.read_archives(spark, archive_path).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "error",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 50 = 0"), k=5)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, in any order."""
    docs = read_table(spark, folder, "documents")
    return build_contamination_report(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `URL_RULES` to each page, following HTML-declared aliases and inferred redirects."""
    pages = read_table(spark, folder, "pages")
    rules = inline_rows(spark, URL_RULES, RULES_SCHEMA)
    aliases = extract_html_aliases(pages).union(infer_redirects(pages))
    return apply_url_rules(pages.select("page_id", "url"), rules, aliases).drop("url")


WORDS_OUTSIDE_REPEATS_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS i FROM docs),
windows AS (
    SELECT *, count(*) OVER ahead AS n, md5(string_agg(word, ' ') OVER ahead) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (SELECT *, n = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate spans of 35+ words and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text = F.ifnull("text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and tokens per document, using a unigram model of `TOKEN_COUNT_MODEL_FILE`."""
    vocabulary = UnigramVocabulary(
        read_pieces(get_tokenizer_path(TOKEN_COUNT_MODEL_FILE))
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


LEFT_OUT_TRIGRAM_SCORES_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS c, unnest(range(len(w))) AS i FROM docs),
grams AS (
    SELECT *, lag(c, 1) OVER own AS b, lag(c, 2) OVER own AS a FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY i)),
counts AS (
    SELECT doc_id, i, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
           count(*) OVER (PARTITION BY b, c) - count(*) OVER (PARTITION BY b, c, doc_id) AS n2,
           count(*) OVER (PARTITION BY a, b, c) - count(*) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM grams),
scores AS (
    SELECT doc_id, n1, log10(CASE
        WHEN i >= 2 AND n3 > 0 THEN n3 / lag(n2) OVER own
        WHEN i >= 1 AND n2 > 0 THEN pow(0.4, least(i, 2) - 1) * n2 / lag(n1) OVER own
        ELSE pow(0.4, least(i, 2)) * greatest(n1, 0.4) / n0 END) AS score
    FROM counts WINDOW own AS (PARTITION BY doc_id ORDER BY i))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (n1 = 0) AS n_unknown,
       coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity
FROM docs LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram backoff model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    with temporary_folder(spark, "ngrams") as ngram_folder:
        model = backoff.count_ngrams(docs, min_count=2, folder=ngram_folder)
        return backoff.score_documents(docs, model, leave_out=True).drop("text")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~is_held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.ifnull(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    return packing.pack_sequences(
        build_training_chunks(read_table(spark, folder, "documents")).drop("ids")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_clusters(
        read_table(spark, folder, "documents"), shingle_words=2
    )

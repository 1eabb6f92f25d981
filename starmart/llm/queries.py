"""Every text operator applied to a folder of tables with production settings.

Each function takes ``(spark, data_dir)``, reads whole tables (``documents``, ``pages`` or ``embeddings``) and
returns a DataFrame.  The tokenizer's vocabulary is read from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, exact, html, language, lines, mixing, neighbours, ngrams, quality, search, simhash, substrings, tries

VOCABULARY = "byte_bpe_50k.json"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a passage of 50 words of an earlier document covers, removed."""
    return substrings.remove_repeated_passages(_table(spark, data_dir, "documents"), window=50).drop("kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of every document's lines that nearly repeat an earlier line."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return rows.join(lines.line_numbers(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"), F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, top=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_main_text(_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model of the corpus."""
    return ngrams.score_documents(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digest_documents(_table(spark, data_dir, "documents"), vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = _table(spark, data_dir, "documents")
    return language.identify_languages(docs, language.train_language_model(docs.where(~language.held_out(F.col("doc_id")))))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact.exact_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes of every document."""
    plan = mixing.mix_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", mixing.taken_words(F.col("parts")).alias("taken"), "parts")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find items that leaked into the collection."""
    return search.search_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"), top=20)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversations with shared openings have in common, node by node of their prefix trie."""
    turns = tries.first_turns(_table(spark, data_dir, "conversations"))
    return tries.prefix_trie(tries.shared_openings(turns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a quarter of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.score_quality(docs, quality.train_quality_model(docs, labels.where(~quality.held_out(F.col("doc_id")))))

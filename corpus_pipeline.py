"""Prepare a document collection for training, stage by stage.

Documents in no known language are dropped, near-duplicate lines and then near-duplicate documents are
removed, the sources are mixed to target weights, and the result is tokenised.  Every stage is written as
Parquet below the session's shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, language, lines, mixing, simhash
from starmart.llm.queries import vocabulary
from starmart.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised with enough certainty; without any known ``lang`` none is."""
    return language.keep_identified(docs, language.train_language_model(docs))


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one, and documents of which no word is left by that."""
    unused = "removed"
    while unused in docs.columns:
        unused += "_"
    marked = lines.remove_repeated_lines(docs, lines=f"{unused}_of", removed=unused)
    left = marked.where(f"{unused} = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(changed).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read each source as often as its target weight asks for, in mixed order."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.decode_documents(bpe.encode_documents(docs, vocabulary()), vocabulary())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("source mix", mixed_sources),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the tokenised mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

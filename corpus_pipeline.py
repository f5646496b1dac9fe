"""Cleaning a text corpus step by step: each stage works on what the one before it kept.

Texts that are not in a known language go first, then repeated lines, near
copies of documents, and documents with benchmark passages; what is left is
encoded.  Every stage is written as a table in the cluster's shared folder, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.decontaminate import drop_contaminated
from aerostar.llm.language import UNKNOWN, identify_language, learn_languages
from aerostar.llm.pieces import encode_pieces
from aerostar.llm.similar_documents import similar_documents
from aerostar.llm.similar_lines import drop_repeated_lines
from aerostar.llm.stored import Stored
from aerostar.llm.texts import tokenizer_file
from aerostar.sources.tables import read_table

#: Least share of a text's n-grams that its language must have; prose has far more.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus's languages."""
    found = identify_language(docs, learn_languages(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut repeated lines out of the texts; ``n_chars`` follows.

    A document of which nothing is left repeats others line by line and goes too.
    """
    shorter = drop_repeated_lines(docs)
    shorter = shorter.where((F.col("n_removed_lines") == 0) | (F.trim("text") != "")).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = similar_documents(docs).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The piece ids of each document, where each piece stands, and the decoded text."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir`` and return the encoded rest."""
    store = Stored(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, source_dir))
    return docs

"""Preparing a document collection for language-model training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
docs has the columns of the documents table and folder holds all tables, and
returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cerebra.llm.decontaminate import drop_contaminated
from cerebra.llm.lines import drop_repeated_lines
from cerebra.llm.pieces import encode_pieces
from cerebra.llm.quality import drop_low_quality
from cerebra.llm.simhash import drop_near_duplicates
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with too few or too repetitive words and outliers of their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document or line already has."""
    return drop_repeated_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The vocabulary pieces of each document that is left."""
    return encode_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are written and read again by the next."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

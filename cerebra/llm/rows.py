"""Joining results back to the documents they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """64-bit key of a document row by its doc_id and text; repeated rows share it, rows without doc_id have one too."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in column ``row_key`` of ``keys``; all columns are kept."""
    gone = keys.select(F.col("row_key").alias("_gone_key")).distinct()
    return docs.join(gone, row_key() == F.col("_gone_key"), "left_anti")

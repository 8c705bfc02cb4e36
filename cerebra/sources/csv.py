"""CSV tables: reading with a header, and pairing keyless tables by row position.

Feature and label tables exported by other tools often carry no key; row i
of one file belongs with row i of its partner.  DataFrames have no row order,
so the position is rebuilt from the scan: Spark tells the file and the byte
at which each row's block starts, and ``monotonically_increasing_id`` numbers
the rows of a block in order.  A row's number is the number of rows in
earlier blocks of its file plus its place in its own block; the counts are one
small row per block.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cerebra.session import new_work_dir


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV file or folder with a header line; typed by ``schema`` or by inference."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def with_row_numbers(df: DataFrame) -> DataFrame:
    """``df``, read straight from files, with the ``path`` of each row's file and its ``row_number`` there, from 1.

    The numbered rows are written once below the checkpoint folder, so later
    stages read fixed numbers instead of renumbering a recomputed scan.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "numbered")
    df.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
              F.monotonically_increasing_id().alias("_id")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    blocks = rows.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return rows.join(blocks, ["path", "_block"]).withColumn(
        "row_number", F.col("_before") + F.col("_id") - F.col("_first") + 1).drop("_block", "_id", "_first", "_rows", "_before")


def unpaired_files(x: DataFrame, y: DataFrame) -> DataFrame:
    """(name, x_rows, y_rows) of files that have no partner (null) or one of another length.

    ``x`` and ``y`` hold name and n_rows of each file; partners share the name.
    """
    both = x.select("name", F.col("n_rows").alias("x_rows")).join(y.select("name", F.col("n_rows").alias("y_rows")), "name", "full")
    return both.where(~F.col("x_rows").eqNullSafe(F.col("y_rows")))


def pair_by_position(x: DataFrame, y: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows of the CSV tables ``x`` and ``y`` joined by file name and row number; ``key`` names both in one.

    ``y`` contributes its ``composite`` column, or else its last column, as
    ``label``.  A single file on each side is a pair whatever the names.  Files
    without partner and unequal row counts are an error, since the pairing
    would silently shift.
    """
    label = "composite" if "composite" in y.columns else y.columns[-1]
    single = len(x.inputFiles()) == len(y.inputFiles()) == 1
    name = F.lit("") if single else F.substring_index("path", "/", -1)
    xs, ys = (with_row_numbers(t).withColumn("name", name) for t in (x, y))
    wrong = unpaired_files(*(t.groupBy("name").agg(F.count("*").alias("n_rows")) for t in (xs, ys))).orderBy("name").limit(5).collect()
    if wrong:
        raise ValueError("feature and label tables differ in length: " + ", ".join(
            f"{r['name'] or 'file'}: {r['x_rows'] or 0} and {r['y_rows'] or 0} rows" for r in wrong))
    ys = ys.select("name", "row_number", F.col(f"`{label}`").cast("double").alias("label"))
    paired = xs.join(ys, ["name", "row_number"])
    return paired.withColumn(key, F.concat_ws("#", "name", "row_number")).drop("name", "path", "row_number")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Rows of CSV files held as bytes: ``files`` (path, content) to path, row_number, cells, error.

    Row numbers count the rows after the header line from 1; ``cells`` maps
    column names to texts, empty ones to null.  A file is parsed in pieces, so a
    task holds its bytes and one piece.  A file that cannot be parsed ends with
    a row that has an ``error`` and no number; a null or empty one has no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "row_number", "cells", "error"]
        cell_map = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                if not len(content.as_buffer() or b""):
                    continue
                done = 0
                try:
                    header = next(csv.reader([bytes(content.as_buffer()[:1 << 16]).decode("utf-8-sig", "replace").splitlines()[0]]))
                    options = pa_csv.ConvertOptions(column_types=dict.fromkeys(header, pa.string()), strings_can_be_null=True, null_values=[""])
                    for piece in pa_csv.open_csv(content.as_buffer(), convert_options=options, parse_options=pa_csv.ParseOptions(
                            newlines_in_values=True)):
                        n, width = piece.num_rows, piece.num_columns
                        order = np.arange(n * width).reshape(width, n).T.ravel()
                        cells = pa.MapArray.from_arrays(pa.array(np.arange(0, n * width + 1, width), pa.int32()),
                                                        pa.array(piece.schema.names * n), pa.concat_arrays(piece.columns).take(pa.array(order)))
                        yield pa.RecordBatch.from_arrays([pa.repeat(path, n), pa.array(np.arange(done + 1, done + n + 1)), cells,
                                                          pa.nulls(n, pa.string())], names)
                        done += n
                except (pa.ArrowInvalid, StopIteration, IndexError) as e:
                    yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([None], pa.int64()), pa.array([None], cell_map),
                                                      pa.array([str(e) or "no header"])], names)

    return files.select("path", "content").mapInArrow(run, "path string, row_number long, cells map<string,string>, error string")

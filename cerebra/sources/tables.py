"""Reading the input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet dataset) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_bands(spark: SparkSession, folder: str, preset: str) -> list[tuple[str, float, float]]:
    """Bands (name, low Hz, high Hz) of one preset from the ``band_definitions`` table.

    The table is a short list of settings; its rows become column expressions.
    """
    from pyspark.sql import functions as F

    rows = read_table(spark, folder, "band_definitions").filter(F.col("preset") == preset).select(
        "band", "lo_hz", "hi_hz").distinct()
    head = rows.orderBy("lo_hz", "band").collect()
    if not head:
        raise ValueError(f"no bands for preset {preset!r}")
    return [(r["band"], float(r["lo_hz"]), float(r["hi_hz"])) for r in head]

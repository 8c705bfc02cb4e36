"""cerebra: Spark jobs for multichannel EEG recordings.

The package turns streamed or uploaded recordings into per-window spectral
features, subject tables and cross-validated regression models.  Every job is
a function from DataFrames (or a table folder) to a DataFrame, built on Spark
SQL, Arrow-batched NumPy stages and MLlib.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

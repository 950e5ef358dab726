"""troika: Spark-native batch and streaming jobs over consumer prices, user
demography, shop price lists and text corpora.

Every job is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans the shuffles. ``troika.jobs`` wraps each one as ``job(spark,
tables_dir)`` for running over a folder of Parquet tables.
"""

__version__ = "0.1.0"

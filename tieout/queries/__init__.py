"""Query entry points, each called as ``query(spark, source_dir)`` and returning a DataFrame.

``source_dir`` contains one ``<table>.parquet`` per source table, or is a warehouse written by a load job.
All other parameters are optional keyword arguments. A query that accepts ``output_dir`` publishes tables there,
defaulting to a new directory under ``spark.checkpoint.dir``. Queries never modify their sources.
"""

"""One job per named query.  Each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the source tables as ``<name>.parquet``.  Jobs that write
(lakes, tables, stream checkpoints) do so in new folders under the session's
shared folder (``spark.checkpoint.dir``) and in new per-run databases.
"""

"""Aviation accident warehouse on Spark.

Raw accident rows are landed as CSV, typed and enriched into a year-partitioned
Parquet lake, exposed as an external table whose partitions are managed in the
catalog, and modelled into a star schema: a staging table, three dimensions and
a fact table.  Every step is a DataFrame or Spark SQL job.

Subpackages:

* ``functions``  column expressions: date and count parsing, text tokens, path years
* ``operators``  DataFrame to DataFrame transforms: curation, models, reports
* ``sources``    readers and writers: landed CSV, the lake, the legacy layout
* ``catalog``    namespaces, external tables and their partitions
* ``plans``      one job per named query, taking ``(spark, source_dir)``
* ``streaming``  Structured Streaming ingestion of landed files
"""

__all__ = ["catalog", "functions", "operators", "plans", "sources", "streaming"]

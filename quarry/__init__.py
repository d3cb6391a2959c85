"""quarry: composable PySpark DataFrame jobs.

Keyed aggregation and word counts, order-table maintenance, change feeds,
clinical change-from-baseline analysis, bibliographic record ETL, per-document
encryption of JSON tables and multigraph analysis, each written as plain
DataFrame transformations that Catalyst plans and Spark distributes.

Layout:

* ``quarry.sources``   -- table readers and record-format sources.
* ``quarry.functions`` -- Column-level building blocks (tokens, JSON, tokens
  of the authenticated-encryption format).
* ``quarry.operators`` -- DataFrame -> DataFrame jobs.
* ``quarry.streaming`` -- Structured Streaming jobs and sinks.
* ``quarry.plans``     -- jobs bound to a folder of Parquet tables, one
  function of ``(spark, base_dir)`` per named query.
"""

__version__ = "0.1.0"

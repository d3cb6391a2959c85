"""Jobs bound to a folder of Parquet tables.

Each public function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the job's result as a DataFrame. Jobs that also store
tables write them under :func:`quarry.session.work_path`. Where a result can be
stated in plain SQL, the module keeps that SQL next to the job as a constant
(DuckDB dialect, over views named like the tables); the tests run both and
compare.
"""

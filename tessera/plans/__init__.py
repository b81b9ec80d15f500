"""Runnable jobs. Each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``<data_dir>/<name>.parquet``).
Jobs that store tables write them to a fresh folder under the session's
``spark.checkpoint.dir``. SQL constants beside a job state its result in
DuckDB's dialect over the same tables, as an independent check.
"""

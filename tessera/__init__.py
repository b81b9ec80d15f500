"""tessera: business-record analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   – reading and writing tables with declared schemas.
* ``functions`` – reusable ``Column`` expressions (text, time, JSON, cipher).
* ``operators`` – DataFrame-to-DataFrame building blocks per domain.
* ``plans``     – runnable jobs: ``job(spark, data_dir, **params) -> DataFrame``.
* ``streaming`` – Structured Streaming forms of the arrival-driven jobs.
"""

__version__ = "0.1.0"

"""Streaming jobs: each runs its stream until the input present is consumed, then
reads the sink back as the result. Running the job again with the same
``out_dir`` resumes from the checkpoint, so only new input files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming import audit, ingest, votes

#: Input files that one batch of a stream takes, at most.
FILES_PER_BATCH = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(jpath))


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder as a stream with the table's declared schema.

    A table stored as one file is watched through its folder, filtered to its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if not _is_dir(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        reader, path = reader.option("pathGlobFilter", base), parent
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_vote_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None, required: int = 2) -> DataFrame:
    """Decide transactions as votes arrive; the result is each transaction's latest decision.

    Every batch appends the decisions it touched to ``out_dir``/decisions, where they can be followed.
    """
    out = out_dir or new_run_dir(spark, "stream_vote_decisions")
    src = read_stream(spark, source or table_path(data_dir, "branch_votes"), "branch_votes")
    q = (votes.live_decisions(src, required).writeStream.foreachBatch(votes.store_decisions(f"{out}/decisions"))
         .option("checkpointLocation", f"{out}/_checkpoint").outputMode("update")
         .trigger(availableNow=True).start())
    _run(q)
    return votes.current_decisions(spark.read.schema(votes.DECISION_SCHEMA).parquet(f"{out}/decisions"))


def stream_partitioned_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Write arriving orders into year/month partitions; report rows per partition."""
    out = out_dir or new_run_dir(spark, "stream_partitioned_ingest")
    src = read_stream(spark, source or table_path(data_dir, "purchase_orders"), "purchase_orders")
    q = (ingest.routed_orders(src).writeStream.format("parquet").partitionBy("year", "month")
         .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
         .trigger(availableNow=True).start(f"{out}/orders"))
    _run(q)
    return ingest.partition_counts(spark.read.parquet(f"{out}/orders"))


def stream_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 source: str | None = None) -> DataFrame:
    """Append audit images of order lines as they arrive; repeats that change nothing emit nothing."""
    out = out_dir or new_run_dir(spark, "stream_audit")
    src = read_stream(spark, source or table_path(data_dir, "order_lines"), "order_lines")
    q = (src.writeStream.foreachBatch(audit.append_changes(f"{out}/audit_log", "line_id", "loaded_at"))
         .option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return (spark.read.schema(audit.log_schema("line_id")).parquet(f"{out}/audit_log")
            .select("line_id", "operation", "old_values", "new_values"))

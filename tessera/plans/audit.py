"""Audit jobs: change capture, snapshot diffs, streamed images, and log searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean, norm
from tessera.operators import audit
from tessera.session import new_run_dir
from tessera.sources.tables import read_csv, read_table, write_csv


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def audit_capture(spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = "1") -> DataFrame:
    """Trim article titles and delete never-viewed drafts; append the audit rows to a log.

    Returns this run's rows. Repeating the same ``run`` adds nothing to the log in ``out_dir``;
    another run logs its changes again, even if they equal earlier ones.
    """
    out = f"{out_dir or new_run_dir(spark, 'audit_capture')}/audit_log"
    doomed = (norm("status") == "draft") & (F.col("view_count") == 0)
    rows = audit.capture_edits(_t(spark, data_dir, "articles"), "content_id", "contents",
                               {"title": clean("title")}, doomed)
    audit.append_run(rows, out, run)
    return rows.select("table_name", "operation", "content_id", "old_values", "new_values")


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net audit rows between a snapshot without archived and one without draft articles."""
    articles = _t(spark, data_dir, "articles")
    before = articles.filter(norm("status") != "archived")
    after = articles.filter(norm("status") != "draft")
    return audit.capture_changes(before, after, "content_id", "contents").select(
        "content_id", "operation", "old_values", "new_values")


def search_audit(spark: SparkSession, data_dir: str, table_name: str | None = None,
                 user_id: int | None = None, k: int = 100) -> DataFrame:
    """Newest log rows matching the optional table and user, at most ``k``."""
    return audit.search(_t(spark, data_dir, "audit_trail"), table_name, user_id, k).select(
        "position", "audit_id", "table_name", "operation", "user_id", "username", "logged_at")


SEARCH_AUDIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, audit_id DESC) AS INTEGER) AS position,
       audit_id, table_name, operation, user_id, username, logged_at
FROM audit_trail ORDER BY logged_at DESC, audit_id DESC LIMIT 100
"""


def user_history(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The newest ``k`` log rows of each actor."""
    log = _t(spark, data_dir, "audit_trail").filter(F.col("user_id").isNotNull())
    return audit.top_k_per(log, "user_id", k).select(
        "user_id", "position", "audit_id", "table_name", "operation", "logged_at")


USER_HISTORY_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC, audit_id DESC)
         AS INTEGER) AS position, audit_id, table_name, operation, logged_at
  FROM audit_trail WHERE user_id IS NOT NULL) WHERE position <= 50
"""


def user_history_by_name(spark: SparkSession, data_dir: str, username: str = "user1", k: int = 50) -> DataFrame:
    """The newest ``k`` log rows that carry exactly this username."""
    log = _t(spark, data_dir, "audit_trail").filter(F.col("username") == username)
    return audit.top_k(log, k).select("position", "audit_id", "user_id", "table_name", "operation", "logged_at")


USER_HISTORY_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, audit_id DESC) AS INTEGER) AS position,
       audit_id, user_id, table_name, operation, logged_at
FROM audit_trail WHERE username = 'user1' ORDER BY logged_at DESC, audit_id DESC LIMIT 50
"""


def entity_history(spark: SparkSession, data_dir: str, table_name: str = "contents",
                   ids: list[int] | None = None, k: int = 50) -> DataFrame:
    """Newest log rows of the given records, matched on the id of either image."""
    rows = audit.entity_rows(_t(spark, data_dir, "audit_trail"), table_name, ids or [1])
    return audit.top_k(rows, k).select("position", "audit_id", "record_id", "operation",
                                       "logged_at")


ENTITY_HISTORY_SQL = """
WITH r AS (SELECT *, TRY_CAST(json_extract_string(TRY_CAST(old_values AS JSON), '$.id') AS BIGINT) AS o,
                     TRY_CAST(json_extract_string(TRY_CAST(new_values AS JSON), '$.id') AS BIGINT) AS n
           FROM audit_trail WHERE table_name = 'contents')
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, audit_id DESC) AS INTEGER) AS position,
       audit_id, CASE WHEN n = 1 THEN n ELSE o END AS record_id, operation, logged_at
FROM r WHERE o = 1 OR n = 1 ORDER BY logged_at DESC, audit_id DESC LIMIT 50
"""


def recent_changes(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31 00:00:00",
                   hours: int = 24) -> DataFrame:
    """Log rows strictly newer than ``as_of`` minus ``hours``."""
    since = dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=hours)
    return (_t(spark, data_dir, "audit_trail")
            .filter(F.col("logged_at") > F.lit(since).cast("timestamp_ntz"))
            .select("audit_id", "table_name", "operation", "logged_at"))


RECENT_CHANGES_SQL = """
SELECT audit_id, table_name, operation, logged_at FROM audit_trail
WHERE logged_at > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 24 HOUR
"""


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes per audited table."""
    return audit.change_counts(_t(spark, data_dir, "audit_trail"))


CHANGE_COUNTS_SQL = """
SELECT table_name, count(*) FILTER (WHERE operation = 'INSERT') AS inserts,
       count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes
FROM audit_trail GROUP BY table_name
"""


def latest_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The newest ``k`` log rows."""
    return audit.top_k(_t(spark, data_dir, "audit_trail"), k).select(
        "position", "audit_id", "logged_at")


LATEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, audit_id DESC) AS INTEGER) AS position,
       audit_id, logged_at FROM audit_trail ORDER BY logged_at DESC, audit_id DESC LIMIT 20
"""


def content_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each version of every article said, and from when to when it was in force; stored as a table."""
    out = f"{out_dir or new_run_dir(spark, 'content_versions')}/versions"
    rows = audit.versions(_t(spark, data_dir, "audit_trail"), "contents", ["title", "status"])
    rows.withColumnRenamed("record_id", "content_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CONTENT_VERSIONS_SQL = """
WITH e AS (SELECT *, TRY_CAST(json_extract_string(TRY_CAST(coalesce(new_values, old_values) AS JSON), '$.id') AS BIGINT)
                     AS content_id
           FROM audit_trail WHERE table_name = 'contents'),
v AS (SELECT content_id, CAST(count(new_values) OVER so_far AS INTEGER) AS version, audit_id,
             json_extract_string(new_values, '$.title') AS title, json_extract_string(new_values, '$.status') AS status,
             logged_at AS valid_from,
             lead(logged_at) OVER (PARTITION BY content_id ORDER BY logged_at, audit_id) AS valid_to, new_values
      FROM e WHERE content_id IS NOT NULL
      WINDOW so_far AS (PARTITION BY content_id ORDER BY logged_at, audit_id ROWS UNBOUNDED PRECEDING))
SELECT * EXCLUDE (new_values) FROM v WHERE new_values IS NOT NULL
"""


def export_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole audit log as CSV files with a header, newest entries first.

    Record images hold password hashes, so they are left out. Returns what the files hold.
    """
    out = f"{out_dir or new_run_dir(spark, 'export_audit')}/audit_csv"
    rows = _t(spark, data_dir, "audit_trail").select(
        "audit_id", "table_name", "operation", "username", "logged_at", "ip_address")
    write_csv(rows.orderBy(F.desc("logged_at"), F.desc("audit_id")), out)
    return read_csv(spark, out, rows.schema)


EXPORT_AUDIT_SQL = "SELECT audit_id, table_name, operation, username, logged_at, ip_address FROM audit_trail"

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators import audit
from tessera.plans import audit as a
from tessera.plans import streams
from tessera.streaming import audit as stream_log
from tessera.sources.tables import SCHEMAS, read_csv, write_csv
from tests.oracle import assert_same

CASES = [
    (a.search_audit, a.SEARCH_AUDIT_SQL),
    (a.user_history, a.USER_HISTORY_SQL),
    (a.user_history_by_name, a.USER_HISTORY_BY_NAME_SQL),
    (a.entity_history, a.ENTITY_HISTORY_SQL),
    (a.recent_changes, a.RECENT_CHANGES_SQL),
    (a.change_counts, a.CHANGE_COUNTS_SQL),
    (a.latest_rows, a.LATEST_ROWS_SQL),
    (a.content_versions, a.CONTENT_VERSIONS_SQL),
    (a.export_audit, a.EXPORT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, data_root + "/odd"), data_root + "/odd", sql)


def _articles(d):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM '{d}/articles.parquet'")
    cols = rel.columns
    return {r[0]: dict(zip(cols, r)) for r in rel.fetchall()}


def _iso(row):
    return {k: (v.isoformat(timespec="microseconds") if hasattr(v, "isoformat") else v)
            for k, v in row.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capture_images(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    arts = _articles(d)
    got = a.audit_capture(spark, d, str(tmp_path / "c")).collect()
    want = {}
    for cid, r in arts.items():
        if (r["status"] or "").strip().lower() == "draft" and r["view_count"] == 0:
            want[cid] = ("DELETE", _iso(r), None)
        elif r["title"] is not None and r["title"] != r["title"].strip():
            want[cid] = ("UPDATE", _iso(r), _iso(dict(r, title=r["title"].strip())))
    rows = {g.content_id: (g.operation, json.loads(g.old_values),
                           json.loads(g.new_values) if g.new_values else None) for g in got}
    assert rows == want


def test_diff_snapshots(spark, sf01):
    arts = _articles(sf01)
    got = {r.content_id: r.operation for r in a.diff_snapshots(spark, sf01).collect()}
    want = {}
    for cid, r in arts.items():
        s = r["status"].strip().lower()
        if s == "archived":
            want[cid] = "INSERT"
        elif s == "draft":
            want[cid] = "DELETE"
    assert got == want


def test_stream_audit_restarts_without_repeats(spark, sf01, tmp_path):
    src = str(tmp_path / "src")
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.mode("append").parquet(src)
    out = str(tmp_path / "out")
    streams.stream_audit(spark, sf01, out, source=src)
    # New arrivals repeat some earlier lines exactly; a restart must not log them again.
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(src)
    log = streams.stream_audit(spark, sf01, out, source=src)
    keys = lines.select("line_id").distinct().count()
    assert log.count() == keys
    assert log.filter("operation != 'INSERT' or old_values is not null").count() == 0
    assert log.select("line_id").distinct().count() == keys


def test_capture_logs_a_change_once(spark, sf01, tmp_path):
    first = a.audit_capture(spark, sf01, str(tmp_path / "log"))
    assert "Join" not in first._jdf.queryExecution().toString()
    again = a.audit_capture(spark, sf01, str(tmp_path / "log"))
    assert again.count() == first.count() == spark.read.parquet(str(tmp_path / "log" / "audit_log")).count()


def test_a_repeated_change_is_logged_again(spark, tmp_path):
    """A made-up title goes from A to B, back, and to B again: three runs, three entries, whatever is rerun."""
    titles = [spark.createDataFrame([(1, t)], "content_id long, title string") for t in "ABAB"]
    for run in (1, 2, 3, 3, 1):
        changes = audit.capture_changes(titles[run - 1], titles[run], "content_id", "contents")
        audit.append_run(changes, str(tmp_path), str(run))
    log = spark.read.parquet(str(tmp_path)).orderBy("run").collect()
    assert [json.loads(r.new_values)["title"] for r in log] == ["B", "A", "B"]


def test_stream_audit_logs_updates_across_and_within_batches(spark, tmp_path):
    """Order lines made up for the test: one changes within a batch, one in a later batch."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    lines = spark.createDataFrame([], SCHEMAS["order_lines"])
    def arrive(*rows):
        made = spark.createDataFrame(rows, "line_id long, quantity int, at string").select(
            "line_id", "quantity", F.col("at").cast("timestamp_ntz").alias("loaded_at"))
        lines.unionByName(made, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(src)
        log = streams.stream_audit(spark, str(tmp_path), out, source=src)
        return sorted((r.line_id, r.operation, r.old_values is None) for r in log.collect())
    first = arrive((1, 5, "2024-01-01"), (1, 6, "2024-01-02"), (2, 1, "2024-01-01"))
    assert first == [(1, "INSERT", True), (1, "UPDATE", False), (2, "INSERT", True)]
    second = arrive((1, 6, "2024-01-02"), (2, 3, "2024-01-03"))
    assert second == sorted(first + [(2, "UPDATE", False)])
    far = arrive((1 << 20, 1, "2024-01-01"), (3, 1, "2024-01-01"))
    assert far == sorted(second + [(1 << 20, "INSERT", True), (3, "INSERT", True)])
    # A batch opens only the files of the key ranges it touches.
    log = spark.read.schema(stream_log.log_schema("line_id")).parquet(f"{out}/audit_log")
    near = stream_log.touched(log, spark.createDataFrame([(5,)], "line_id long"), "line_id")
    opened = {r[0] for r in near.select(F.input_file_name()).distinct().collect()}
    assert opened and all("range=0/" in path for path in opened)
    assert re.search(r"PartitionFilters: \[[^]]*range#", near._jdf.queryExecution().executedPlan().toString())


def test_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " ", "a,b", '"', '""', 'a"b', "\\", '\\"', "x\\", "a\nb", "a\r\nb", "\r", "\n", " pad ", "\tt\t",
             "ñ€😀", "#c", "null", "\\N", '",\n"', "'"]
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(n, text, text, at) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, one string, two string, at timestamp_ntz")
    write_csv(df, str(tmp_path / "c"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "c"), df.schema).collect())) == rows

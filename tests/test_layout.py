import pytest
from pyspark.sql import functions as F

from tessera.plans import layout
from tests.oracle import assert_same, oracle_rows

CASES = [
    (layout.sales_partitioned_write, layout.SALES_PARTITIONED_WRITE_SQL),
    (layout.partition_bounds, layout.PARTITION_BOUNDS_SQL),
    (layout.route_rows, layout.ROUTE_ROWS_SQL),
    (layout.sales_retention, layout.SALES_RETENTION_SQL),
    (layout.period_summary, layout.PERIOD_SUMMARY_SQL),
    (layout.branch_sales, layout.BRANCH_SALES_SQL),
    (layout.write_clustered, layout.WRITE_CLUSTERED_SQL),
    (layout.lookup_keys, layout.LOOKUP_KEYS_SQL),
    (layout.filter_any, layout.FILTER_ANY_SQL),
    (layout.copy_into, layout.COPY_INTO_SQL),
    (layout.read_branches, layout.READ_BRANCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


def test_range_hash_layout_keeps_yearly_totals(spark, sf01):
    df = layout.range_hash_layout(spark, sf01)
    per_year = {r.year: r.rows for r in df.groupBy("year").agg(F.sum("rows").alias("rows")).collect()}
    want = dict(oracle_rows(sf01, "SELECT year(ordered_at), count(*) FROM "
                                  "(SELECT DISTINCT * FROM purchase_orders) GROUP BY 1"))
    assert per_year == want
    assert set(r.bucket for r in df.collect()) <= {0, 1, 2, 3}


def test_partition_sizes(spark, sf01):
    rows = layout.partition_sizes(spark, sf01).collect()
    want = dict(oracle_rows(sf01, "SELECT year(ordered_at), count(*) FROM "
                                  "(SELECT DISTINCT * FROM purchase_orders) GROUP BY 1"))
    assert {r.year: r.rows for r in rows} == want
    assert all(r.bytes > 0 for r in rows)


def test_profile_table(spark, sf01):
    got = {r.column_name: r for r in layout.profile_table(spark, sf01).collect()}
    for col in ["order_id", "customer_id", "total", "status", "branch_id"]:
        n, nulls, d, lo, hi = oracle_rows(
            sf01, f"SELECT count(*), count(*) - count({col}), count(DISTINCT {col}), "
                  f"CAST(min({col}) AS VARCHAR), CAST(max({col}) AS VARCHAR) FROM purchase_orders")[0]
        r = got[col]
        assert (r.rows, r.nulls, r.distinct_values, r.min_value, r.max_value) == (n, nulls, d, lo, hi)


def test_profile_counts_equal_values_once(spark):
    from tessera.operators.layout import profile_table
    rows = spark.createDataFrame(
        [(0.0, "a", ["x, y"], None), (-0.0, "A", ["x", "y"], None), (float("nan"), "", [], None), (float("nan"), None, None, None), (1.5, "a", [], None)],
        "amount double, `a name` string, tags array<string>, nothing int")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile_table(rows).collect()}
    assert got == {"amount": (5, 0, 3), "a name": (5, 1, 3), "tags": (5, 1, 3), "nothing": (5, 5, 0)}
    assert [r.rows for r in profile_table(rows.limit(0)).collect()] == [0] * 4
    assert "Expand" not in profile_table(rows)._jdf.queryExecution().executedPlan().toString()


def test_rewrite_is_idempotent_and_round_trips(spark, sf01, tmp_path):
    path = str(tmp_path / "monthly")
    first = sorted(layout.sales_partitioned_write(spark, sf01, path).collect())
    second = sorted(layout.sales_partitioned_write(spark, sf01, path).collect())
    assert first == second
    stored = spark.read.parquet(path).drop("year", "month")
    raw = spark.read.parquet(f"{sf01}/purchase_orders.parquet").distinct()
    assert stored.exceptAll(raw.select(*stored.columns)).count() == 0
    assert stored.count() == raw.count()


def test_retention_rerun_drops_nothing(spark, sf01, tmp_path):
    from tessera.operators.layout import apply_retention
    from tessera.session import new_run_dir
    path = layout.write_monthly(spark, sf01, new_run_dir(spark, "retention-test"))
    first = apply_retention(spark, path, "2025-10-15", 24)
    assert first.filter("dropped").count() > 0
    again = apply_retention(spark, path, "2025-10-15", 24)
    assert again.filter("dropped").count() == 0
    assert spark.read.parquet(path).filter("year < 2023").count() == 0


def test_retention_refuses_foreign_paths(spark, sf01):
    from tessera.operators.layout import apply_retention
    with pytest.raises(PermissionError):
        apply_retention(spark, f"{sf01}/purchase_orders.parquet", "2030-01-01", 1)


def test_pruned_reads(spark, sf01, tmp_path):
    path = layout.write_monthly(spark, sf01, str(tmp_path / "m"))
    df = layout.period_summary_pruned(spark, path, "2023-06-01", "2023-08-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert_same(df, sf01, layout.PERIOD_SUMMARY_SQL)
    rh = str(tmp_path / "rh")
    layout.range_hash_layout(spark, sf01, path=rh)
    got = layout.recent_customer_sales(spark, rh, 42, "2024-01-01", 100).select("order_id").collect()
    want = oracle_rows(sf01, "SELECT DISTINCT order_id, ordered_at FROM purchase_orders WHERE customer_id = 42 "
                             "AND ordered_at >= TIMESTAMP '2024-01-01' ORDER BY ordered_at DESC, order_id DESC LIMIT 100")
    assert [r.order_id for r in got] == [w[0] for w in want]


def test_clustered_copy_is_sorted(spark, sf01, tmp_path):
    path = str(tmp_path / "c")
    layout.write_clustered(spark, sf01, path)
    from pyspark.sql import functions as F
    parts = (spark.read.parquet(path).withColumn("f", F.input_file_name())
             .groupBy("f").agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
             .orderBy("lo").collect())
    for a, b in zip(parts, parts[1:]):
        assert a.hi <= b.lo


def test_copy_into_keeps_what_is_stored(spark, sf001, tmp_path):
    archive = str(tmp_path / "archive")
    once = layout.copy_into(spark, sf001, archive).count()
    assert layout.copy_into(spark, sf001, archive).count() == 2 * once > 0

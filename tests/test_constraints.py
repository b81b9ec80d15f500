import pytest
from pyspark.sql import functions as F

from tessera.operators import constraints as ops
from tessera.plans import constraints as c
from tests.oracle import assert_same

CASES = [
    (c.check_rows, c.CHECK_ROWS_SQL),
    (c.check_unique, c.CHECK_UNIQUE_SQL),
    (c.check_foreign_key, c.CHECK_FOREIGN_KEY_SQL),
    (c.delete_cascade, c.DELETE_CASCADE_SQL),
    (c.delete_restrict, c.DELETE_RESTRICT_SQL),
    (c.accept_whole_groups, c.ACCEPT_WHOLE_GROUPS_SQL),
    (c.order_lines_merge, c.ORDER_LINES_MERGE_SQL),
    (c.confirm_order_totals, c.CONFIRM_ORDER_TOTALS_SQL),
    (c.assign_keys, c.ASSIGN_KEYS_SQL),
    (c.affected_rows, c.AFFECTED_ROWS_SQL),
    (c.deactivate_overdrawn, c.DEACTIVATE_OVERDRAWN_SQL),
    (c.retail_clean_load, c.RETAIL_CLEAN_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


def test_merge_keeps_stored_rows_and_a_rerun_changes_nothing(spark, sf01, tmp_path):
    lines = c.order_lines_merge(spark, sf01, str(tmp_path / "first"))
    changed = lines.withColumn("quantity", F.when(F.col("line_id") % 5 == 0, 77).otherwise(F.col("quantity")))
    changed.filter("line_id % 10 < 6").write.parquet(str(tmp_path / "stored"))
    once = c.order_lines_merge(spark, sf01, str(tmp_path / "once"), str(tmp_path / "stored"))
    assert once.filter("quantity = 77").count() == changed.filter("line_id % 10 < 6 and quantity = 77").count() > 0
    assert once.count() == lines.count()
    again = c.order_lines_merge(spark, sf01, str(tmp_path / "again"), str(tmp_path / "once"))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_clean_load_accounts_for_every_row(spark, sf01, tmp_path):
    out = str(tmp_path / "clean")
    q = c.retail_clean_load(spark, sf01, out)
    for name, key in [("order_lines", "line_id"), ("products", "product_id"),
                      ("purchase_orders", "order_id")]:
        raw = spark.read.parquet(f"{sf01}/{name}.parquet").distinct()
        clean = spark.read.parquet(f"{out}/clean/{name}")
        bad = q.filter(F.col("table_name") == name).select("row_id").distinct().count()
        assert clean.count() + bad == raw.count()
    again = c.retail_clean_load(spark, sf01, str(tmp_path / "again"))
    assert sorted(again.collect()) == sorted(q.collect())


def test_whole_groups_split_is_complete(spark, sf01, tmp_path):
    out = str(tmp_path / "g")
    v = c.accept_whole_groups(spark, sf01, out)
    ok = spark.read.parquet(f"{out}/orders").count()
    rej = spark.read.parquet(f"{out}/rejected_orders").count()
    assert ok + rej == v.count()
    assert spark.read.parquet(f"{out}/lines").filter("quantity <= 0 or quantity is null").count() == 0


def test_one_refusal_keeps_all_that_hangs_on_its_root(spark):
    """A made-up firm: teams go with their firm and members with their team, but an open bill refuses."""
    make = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split()))
    tables = {"firms": make([(1,), (2,), (3,)], "firm"), "teams": make([(10, 1), (20, 2), (21, 2), (30, 3)], "team of_firm"),
              "members": make([(100, 10), (200, 20), (201, 21), (300, 30), (301, None)], "member of_team"), "bills": make([(7, 201)], "bill payer")}
    references = [ops.Reference("members", "of_team", "teams", True), ops.Reference("bills", "payer", "members", False),
                  ops.Reference("teams", "of_firm", "firms", True)]
    keys = {"firms": "firm", "teams": "team", "members": "member", "bills": "bill"}
    done = ops.delete_over_references(tables, keys, references, "firms", make([(1,), (2,), (1,)], "firm"))
    assert sorted(map(tuple, done.decided.collect())) == [(1, True), (2, False)]
    left = {name: sorted(r[0] for r in t.collect()) for name, t in done.kept.items()}
    assert left == {"firms": [2, 3], "teams": [20, 21, 30], "members": [200, 201, 300, 301], "bills": [7]}

import pytest

from tessera.plans import retail
from tests.oracle import assert_same

CASES = [
    (retail.monthly_product_sales, retail.MONTHLY_PRODUCT_SALES_SQL),
    (retail.monthly_top_products, retail.MONTHLY_TOP_PRODUCTS_SQL),
    (retail.late_sales_refresh, retail.LATE_SALES_REFRESH_SQL),
    (retail.orders_per_customer, retail.ORDERS_PER_CUSTOMER_SQL),
    (retail.order_count_subquery, retail.ORDERS_PER_CUSTOMER_SQL),
    (retail.active_customers, retail.ACTIVE_CUSTOMERS_SQL),
    (retail.order_lines_enriched, retail.ORDER_LINES_ENRICHED_SQL),
    (retail.big_spenders, retail.BIG_SPENDERS_SQL),
    (retail.big_spenders_exists, retail.BIG_SPENDERS_SQL),
    (retail.customer_spend_rank, retail.CUSTOMER_SPEND_RANK_SQL),
    (retail.above_average_orders, retail.ABOVE_AVERAGE_ORDERS_SQL),
    (retail.recent_customer_orders, retail.RECENT_CUSTOMER_ORDERS_SQL),
    (retail.bought_together, retail.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


@pytest.mark.parametrize("hint", ["broadcast", "shuffle_hash", "merge"])
def test_join_hints_agree(spark, sf01, hint):
    assert_same(retail.order_lines_enriched(spark, sf01, hint=hint), sf01,
                retail.ORDER_LINES_ENRICHED_SQL)


def test_top_products_plan_cuts_groups_early(spark, sf01):
    from tessera.operators.retail import top_per_month
    sales = retail.monthly_product_sales(spark, sf01)
    plan = top_per_month(sales)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rank_has_no_single_partition_window(spark, sf01):
    df = retail.customer_spend_rank(spark, sf01)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    # The only single-partition step may be the per-range-partition totals.
    for i, line in enumerate(plan):
        if "Exchange SinglePartition" in line:
            assert "keys=[_part" in plan[i + 1]


def test_refresh_replaces_only_touched_months(spark, sf01, tmp_path):
    since = "2025-10-01 00:00:00"
    changed = retail.late_sales_refresh(spark, sf01, since, out_dir=str(tmp_path))
    months = {r.month for r in changed.select("month").distinct().collect()}
    stored = spark.read.parquet(str(tmp_path)).select("month", "position", "product_name", "revenue", "buyers")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, retail.monthly_top_products(spark, sf01).collect()))
    # Every task of a write names its files after the write, so old months keep the name of the first one.
    writes = {p.parent.name: {f.name.split("-")[2] for f in p.parent.glob("*.parquet")} for p in tmp_path.glob("month=*/*.parquet")}
    first = writes["month=2022-03-01"]
    assert months and all(writes[f"month={m}"] != first for m in months)
    assert sum(w == first for w in writes.values()) > 30
    assert retail.late_sales_refresh(spark, sf01, "2030-01-01 00:00:00").count() == 0

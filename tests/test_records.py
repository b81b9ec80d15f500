import pytest

from tessera.plans import records as r
from tests.oracle import assert_same

CASES = [
    (r.cross_pairs, r.CROSS_PAIRS_SQL),
    (r.flatten_records, r.FLATTEN_RECORDS_SQL),
    (r.book_catalog, r.BOOK_CATALOG_SQL),
    (r.nest_records, r.NEST_RECORDS_SQL),
    (r.collect_children, r.COLLECT_CHILDREN_SQL),
    (r.distinct_values, r.DISTINCT_VALUES_SQL),
    (r.average_by_label, r.AVERAGE_BY_LABEL_SQL),
    (r.table_counts, r.TABLE_COUNTS_SQL),
    (r.missing_keys, r.MISSING_KEYS_SQL),
    (r.stack_tables, r.STACK_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = data_root + "/odd"
    assert_same(job(spark, odd), odd, sql)

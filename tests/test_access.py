import duckdb
import pytest
from pyspark.sql import functions as F
from tessera.operators import access as ops
from tessera.plans import access as a
from tests.oracle import assert_same

CASES = [
    (a.effective_permissions, a.EFFECTIVE_PERMISSIONS_SQL),
    (a.authorize, a.AUTHORIZE_SQL),
    (a.visible_rows, a.VISIBLE_ROWS_SQL),
    (a.owner_only_changes, a.OWNER_ONLY_CHANGES_SQL),
    (a.authorize_owner_or_permission, a.AUTHORIZE_OWNER_OR_PERMISSION_SQL),
    (a.user_role_names, a.USER_ROLE_NAMES_SQL),
    (a.decrypt_columns, a.DECRYPT_COLUMNS_SQL),
    (a.assign_roles, a.ASSIGN_ROLES_SQL),
    (a.role_catalog, a.ROLE_CATALOG_SQL),
    (a.delete_users, a.DELETE_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, data_root + "/odd"), data_root + "/odd", sql)


def test_role_catalog_counts_each_holder_once(spark):
    from tessera.operators import access as ops
    # Made-up users: a repeated row, a repeated role, an unknown role name and an empty list.
    users = spark.createDataFrame(
        [(1, ["Viewer", "Viewer"]), (1, ["Viewer"]), (2, ["Ghost"]), (3, [])],
        "user_id long, roles array<string>")
    got = {r.role: (len(r.permissions), r.holders) for r in ops.role_catalog(users).collect()}
    assert got == {"Administrator": (14, 0), "Editor": (5, 0), "Author": (3, 0),
                   "Viewer": (4, 1), "Ghost": (0, 1)}


def test_administrator_holds_fourteen(spark, sf01):
    from tessera.operators import access
    g = access.grants(spark)
    counts = {r.role: r["count"] for r in g.groupBy("role").count().collect()}
    assert counts == {"Administrator": 14, "Editor": 5, "Author": 3, "Viewer": 4}


def serial_registration(data_dir):
    rows = duckdb.sql(f"SELECT user_id, username, email, full_name FROM '{data_dir}/app_users.parquet' "
                      "ORDER BY created_at, user_id").fetchall()
    names, emails, out = set(), set(), {}
    for uid, u, e, f in rows:
        if any(x is None or x.strip() == "" for x in (u, e, f)):
            out[uid] = (False, "missing")
        elif u in names or e in emails:
            out[uid] = (False, "taken")
        else:
            names.add(u)
            emails.add(e)
            out[uid] = (True, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_is_serial(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    got = a.register_users(spark, d, out_dir=str(tmp_path / "r"))
    assert {r.user_id: (r.accepted, r.reason) for r in got.collect()} == serial_registration(d)
    users = spark.read.parquet(str(tmp_path / "r" / "users"))
    assert users.filter(F.col("ssn").isNull()).count() == 0


def test_role_changes(spark, sf01, tmp_path):
    c = a.create_roles(spark, sf01, str(tmp_path / "c"))
    assert c.filter("role = 'Author+Editor' and created").count() == 1
    r = a.revoke_roles(spark, sf01, str(tmp_path / "r"))
    # Author is covered by Editor, so users holding both lose Author.
    both = spark.read.parquet(f"{sf01}/app_users.parquet").filter(
        F.array_contains("roles", "Editor") & F.array_contains("roles", "Author")).count()
    assert r.filter("role = 'Author' and removed").count() == both


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_role_requests_equal_a_serial_run(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    grants = {role: set() for role in ops.SEEDED_ROLES}
    for role, resource, action in ops.grant_rows():
        grants[role].add(f"{resource}:{action}")
    valid = grants["Administrator"]
    held = {u: {r for r in roles or [] if r in grants} for u, roles in duckdb.sql(
        f"SELECT user_id, roles FROM '{d}/app_users.parquet'").fetchall()}
    rights = lambda: {(u, p) for u, roles in held.items() for r in roles for p in grants[r]}
    before, refused = rights(), set()
    for request, action, user, role, permissions in duckdb.sql(
            f"SELECT request_id, upper(trim(action)), user_id, role, permissions FROM '{d}/role_requests.parquet' "
            "ORDER BY requested_at, request_id").fetchall():
        if action == "CREATE" and role is not None and role not in grants:
            grants[role] = valid & set(permissions or [])
        elif action == "ASSIGN" and user in held and role in grants and role not in held[user]:
            held[user].add(role)
        elif action == "REVOKE" and role in held.get(user, ()):
            held[user].remove(role)
        else:
            refused.add(request)
    after = rights()
    want = {(*x, "gained") for x in after - before} | {(*x, "lost") for x in before - after}
    got = [tuple(r) for r in a.process_role_requests(spark, d, str(tmp_path)).collect()]
    assert len(got) == len(want) and set(got) == want
    stored = lambda name: [tuple(r) for r in spark.read.parquet(str(tmp_path / name)).collect()]
    assert set(stored("links")) == {(u, r) for u, roles in held.items() for r in roles}
    assert {r[0] for r in stored("refused")} == refused
    assert {r[0] for r in stored("roles")} == set(grants)

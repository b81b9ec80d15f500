"""Access-control jobs: permissions, policies, role changes, onboarding and column encryption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cipher
from tessera.operators import access, constraints
from tessera.operators.access import record_id
from tessera.operators.rate_limit import replay_limit
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# The seeded grants in SQL form, for the statements below.
GRANTS_SQL = """
WITH p AS (SELECT r AS resource, a AS action FROM (VALUES ('User'), ('Content'), ('Role')) x(r),
           (VALUES ('Create'), ('Read'), ('Update'), ('Delete')) y(a)
           UNION ALL VALUES ('Content', 'Publish'), ('Audit', 'Read')),
rules(role, r, a) AS (VALUES ('Administrator', '*', '*'), ('Editor', 'Content', '*'),
      ('Author', 'Content', 'Create'), ('Author', 'Content', 'Read'), ('Author', 'Content', 'Update'),
      ('Viewer', '*', 'Read')),
grants AS (SELECT DISTINCT role, resource || ':' || action AS permission FROM rules JOIN p
           ON (r = '*' OR r = resource) AND (a = '*' OR a = action)),
eff AS (SELECT DISTINCT u.user_id, g.permission
        FROM (SELECT user_id, unnest(roles) AS role FROM app_users) u JOIN grants g ON g.role = u.role)
"""


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct permissions per user through the seeded grants of their roles."""
    return access.effective_permissions(_t(spark, data_dir, "app_users"))


EFFECTIVE_PERMISSIONS_SQL = GRANTS_SQL + "SELECT user_id, permission FROM eff"


def role_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roles screen: every role with its nested permissions and how many users hold it."""
    return access.role_catalog(_t(spark, data_dir, "app_users"))


ROLE_CATALOG_SQL = GRANTS_SQL + """,
g AS (SELECT DISTINCT role, resource, action FROM rules JOIN p
      ON (r = '*' OR r = resource) AND (a = '*' OR a = action)),
gl AS (SELECT role, list({'resource': resource, 'action': action} ORDER BY resource, action)
              AS permissions FROM g GROUP BY role),
held AS (SELECT role, count(DISTINCT user_id) AS holders
         FROM (SELECT user_id, unnest(roles) AS role FROM app_users) WHERE role IS NOT NULL
         GROUP BY role),
names AS (SELECT role FROM (VALUES ('Administrator'), ('Editor'), ('Author'), ('Viewer')) v(role)
          UNION SELECT role FROM held)
SELECT n.role, coalesce(gl.permissions, []) AS permissions, coalesce(h.holders, 0) AS holders
FROM names n LEFT JOIN gl USING (role) LEFT JOIN held h USING (role)
"""


def authorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """May each author publish each of their articles?"""
    req = (_t(spark, data_dir, "articles").filter(F.col("author_id").isNotNull())
           .select("content_id", F.col("author_id").alias("user_id")))
    return access.authorize(req, _t(spark, data_dir, "app_users"), "Content:Publish").select(
        "content_id", "user_id", "allowed")


AUTHORIZE_SQL = GRANTS_SQL + """
SELECT a.content_id, a.author_id AS user_id,
       EXISTS (SELECT 1 FROM eff WHERE eff.user_id = a.author_id AND permission = 'Content:Publish') AS allowed
FROM articles a WHERE a.author_id IS NOT NULL
"""


def visible_rows(spark: SparkSession, data_dir: str, user_id: int | None = 1) -> DataFrame:
    """Articles the user may read."""
    return access.visible(_t(spark, data_dir, "articles"), user_id).select(
        "content_id", "status", "author_id")


VISIBLE_ROWS_SQL = """
SELECT content_id, status, author_id FROM articles
WHERE lower(trim(status)) = 'published' OR author_id = 1
"""


def _content_changes(spark: SparkSession, data_dir: str, operations: list[str]) -> DataFrame:
    log = _t(spark, data_dir, "audit_trail").filter(
        (F.col("table_name") == "contents") & F.col("operation").isin(*operations))
    rid = F.when(F.col("old_values").isNotNull(), record_id("old_values")).otherwise(
        record_id("new_values"))
    return log.select("audit_id", "user_id", rid.alias("content_id"))


def owner_only_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged content updates and deletes checked against the owner-only write policy."""
    changes = _content_changes(spark, data_dir, ["UPDATE", "DELETE"])
    checked = access.owner_or_permission(changes, _t(spark, data_dir, "articles"),
                                         _t(spark, data_dir, "app_users"), None)
    return checked.select("audit_id", "content_id", "allowed")


_RECORD_CTE = """
c AS (SELECT audit_id, user_id,
             CASE WHEN old_values IS NOT NULL
                  THEN TRY_CAST(json_extract_string(TRY_CAST(old_values AS JSON), '$.id') AS BIGINT)
                  ELSE TRY_CAST(json_extract_string(TRY_CAST(new_values AS JSON), '$.id') AS BIGINT)
             END AS content_id
      FROM audit_trail WHERE table_name = 'contents' AND operation IN ({ops}))
"""

OWNER_ONLY_CHANGES_SQL = "WITH " + _RECORD_CTE.format(ops="'UPDATE', 'DELETE'") + """
SELECT c.audit_id, c.content_id,
       coalesce(c.user_id IS NOT NULL AND a.author_id = c.user_id, false) AS allowed
FROM c LEFT JOIN articles a ON a.content_id = c.content_id
"""


def authorize_owner_or_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged content updates: allowed for the owner or a holder of Content:Update."""
    changes = _content_changes(spark, data_dir, ["UPDATE"])
    checked = access.owner_or_permission(changes, _t(spark, data_dir, "articles"),
                                         _t(spark, data_dir, "app_users"), "Content:Update")
    return checked.select("audit_id", "allowed")


AUTHORIZE_OWNER_OR_PERMISSION_SQL = GRANTS_SQL + ", " + _RECORD_CTE.format(ops="'UPDATE'") + """
SELECT c.audit_id,
       coalesce(c.user_id IS NOT NULL AND a.content_id IS NOT NULL AND (a.author_id = c.user_id OR
         EXISTS (SELECT 1 FROM eff WHERE eff.user_id = c.user_id AND permission = 'Content:Update')), false)
       AS allowed
FROM c LEFT JOIN articles a ON a.content_id = c.content_id
"""


def user_role_names(spark: SparkSession, data_dir: str, active_only: bool = True) -> DataFrame:
    """Sorted distinct role names per user (active users only by default, as sign-in)."""
    users = _t(spark, data_dir, "app_users")
    if active_only:
        users = users.filter(F.col("is_active"))
    names = F.sort_array(F.array_distinct(F.filter("roles", lambda r: r.isNotNull())))
    return users.select("user_id", "username", names.alias("role_names"))


USER_ROLE_NAMES_SQL = """
SELECT user_id, username, list_sort(list_distinct(roles)) AS role_names FROM app_users WHERE is_active
"""


def register_users(spark: SparkSession, data_dir: str, master_key: str = cipher.DEFAULT_KEY,
                   out_dir: str | None = None) -> DataFrame:
    """Onboard the users as sign-up requests; store users, role links and rejections."""
    out = out_dir or new_run_dir(spark, "register_users")
    reg = access.register_users(_t(spark, data_dir, "app_users"), master_key)
    reg.decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    reg.users.write.mode("overwrite").parquet(f"{out}/users")
    reg.links.write.mode("overwrite").parquet(f"{out}/user_roles")
    reg.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/decisions")


def encrypt_columns(spark: SparkSession, data_dir: str,
                    master_key: str = cipher.DEFAULT_KEY) -> DataFrame:
    """SSN and phone as Base64 AES-256-CBC ciphertext."""
    return _t(spark, data_dir, "app_users").select(
        "user_id", cipher.encrypt("ssn", master_key).alias("ssn_enc"),
        cipher.encrypt("phone", master_key).alias("phone_enc"))


def decrypt_columns(spark: SparkSession, data_dir: str,
                    master_key: str = cipher.DEFAULT_KEY) -> DataFrame:
    """The encrypted SSN and phone decrypted back to text."""
    enc = encrypt_columns(spark, data_dir, master_key)
    return enc.select("user_id", cipher.decrypt("ssn_enc", master_key).alias("ssn"),
                      cipher.decrypt("phone_enc", master_key).alias("phone"))


DECRYPT_COLUMNS_SQL = """
SELECT user_id, coalesce(ssn, '') AS ssn, coalesce(phone, '') AS phone FROM app_users
"""


def assign_roles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Viewer for users without a role, Auditor for administrators; store the new links."""
    out = out_dir or new_run_dir(spark, "assign_roles")
    users = _t(spark, data_dir, "app_users")
    requests = (users.filter(F.size("roles") == 0).select("user_id", F.lit("Viewer").alias("role"))
                .unionByName(users.filter(F.array_contains("roles", "Administrator"))
                             .select("user_id", F.lit("Auditor").alias("role"))))
    change = access.assign_roles(access.user_roles(users), requests, access.SEEDED_ROLES)
    change.links.write.mode("overwrite").parquet(f"{out}/user_roles")
    return change.report.select("user_id", "role", "added")


ASSIGN_ROLES_SQL = """
WITH r AS (SELECT user_id, 'Viewer' AS role, roles FROM app_users WHERE len(roles) = 0
           UNION ALL SELECT user_id, 'Auditor', roles FROM app_users WHERE list_contains(roles, 'Administrator'))
SELECT user_id, role,
       role IN ('Administrator', 'Editor', 'Author', 'Viewer') AND NOT list_contains(roles, role) AS added
FROM r
"""


def create_roles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Composite roles for the role sets users hold together.

    Each distinct set of two or more known roles held by some user asks for a
    role named by its sorted members joined with '+', granting the union of
    their permissions; names already in use are refused. Stores the roles
    created and their grants.
    """
    out = out_dir or new_run_dir(spark, "create_roles")
    users = _t(spark, data_dir, "app_users")
    known = F.filter(F.array_distinct("roles"), lambda r: r.isin(*access.SEEDED_ROLES))
    sets = users.select(F.array_sort(known).alias("members")).filter(F.size("members") >= 2).distinct()
    grants = F.broadcast(access.grants(spark))
    perms = (sets.select("members", F.explode("members").alias("role")).join(grants, "role")
             .groupBy("members").agg(F.array_sort(F.collect_set("permission")).alias("permissions")))
    requests = perms.select(F.array_join("members", "+").alias("role"), "permissions")
    decided = access.create_roles(spark, requests, access.SEEDED_ROLES)
    decided.write.mode("overwrite").parquet(f"{out}/requests")
    (decided.filter("created").select("role", F.explode("permissions").alias("permission"))
     .write.mode("overwrite").parquet(f"{out}/grants"))
    return spark.read.parquet(f"{out}/requests").select("role", "permissions", "created")


def revoke_roles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revoke redundant and stale role links; report requests for pairs not held.

    Requests: every role a user holds whose permissions another held role
    already covers, and Viewer for every inactive user.
    """
    out = out_dir or new_run_dir(spark, "revoke_roles")
    users = _t(spark, data_dir, "app_users")
    links = access.user_roles(users)
    g = access.grants(spark)
    size = g.groupBy("role").agg(F.count(F.lit(1)).alias("_n"))
    # (weaker, stronger) role pairs where every grant of the weaker is also held by the stronger.
    cover = (g.alias("w").join(g.alias("s"), F.col("w.permission") == F.col("s.permission"))
             .filter(F.col("w.role") != F.col("s.role"))
             .groupBy(F.col("w.role").alias("weak"), F.col("s.role").alias("strong"))
             .agg(F.count(F.lit(1)).alias("_shared"))
             .join(size.withColumnRenamed("role", "weak"), "weak")
             .filter(F.col("_shared") == F.col("_n")).select("weak", "strong"))
    redundant = (links.join(F.broadcast(cover), F.col("role") == F.col("weak"))
                 .join(links.select("user_id", F.col("role").alias("strong")), ["user_id", "strong"],
                       "left_semi")
                 .select("user_id", "role"))
    stale = users.filter(~F.col("is_active")).select("user_id", F.lit("Viewer").alias("role"))
    change = access.revoke_roles(links, redundant.unionByName(stale).distinct())
    change.links.write.mode("overwrite").parquet(f"{out}/user_roles")
    return change.report.select("user_id", "role", "removed")


def process_role_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the queued role requests and report each permission that a user gained or lost.

    Stores the roles with their permissions, the user role links and the refused requests.
    """
    out = out_dir or new_run_dir(spark, "process_role_requests")
    state = access.process_requests(_t(spark, data_dir, "app_users"), _t(spark, data_dir, "role_requests"))
    stored = {}
    for name in ("roles", "links", "refused"):
        getattr(state, name).write.mode("overwrite").parquet(f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
    return access.permission_changes(state._replace(**stored))


def delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete deactivated users with their role links, except those who wrote an article.

    Stores the users and role links left. Audit entries do not refer to users and stay.
    """
    out = out_dir or new_run_dir(spark, "delete_users")
    users, articles = _t(spark, data_dir, "app_users"), _t(spark, data_dir, "articles")
    names = F.array_distinct(F.filter("roles", lambda r: r.isNotNull()))
    links = (users.select("user_id", F.explode(names).alias("role"))
             .withColumn("link", F.concat_ws(":", F.col("user_id").cast("string"), "role")))
    asked = users.filter(~F.col("is_active")).select("user_id")
    done = constraints.delete_over_references(
        {"users": users, "role_links": links, "articles": articles}, {"users": "user_id", "role_links": "link", "articles": "content_id"},
        [constraints.Reference("role_links", "user_id", "users", True), constraints.Reference("articles", "author_id", "users", False)],
        "users", asked)
    done.kept["users"].write.mode("overwrite").parquet(f"{out}/users")
    done.kept["role_links"].drop("link").write.mode("overwrite").parquet(f"{out}/role_links")
    wrote = articles.groupBy(F.col("author_id").alias("user_id")).agg(F.count("*").alias("_n"))
    return (done.decided.withColumnRenamed("root", "user_id").join(wrote, "user_id", "left")
            .join(users.select("user_id", F.coalesce(F.size(names), F.lit(0)).alias("_links")), "user_id")
            .select("user_id", F.coalesce("_n", F.lit(0).cast("long")).alias("articles"),
                    F.greatest(F.col("_links"), F.lit(0)).cast("long").alias("role_links"), "deleted"))


DELETE_USERS_SQL = """
SELECT u.user_id, count(a.content_id) AS articles,
       any_value(coalesce(len(list_distinct(u.roles)), 0)) AS role_links, count(a.content_id) = 0 AS deleted
FROM app_users u LEFT JOIN articles a ON a.author_id = u.user_id WHERE NOT u.is_active GROUP BY u.user_id
"""


def rate_limit_replay(spark: SparkSession, data_dir: str, limit: int = 5, hours: float = 24) -> DataFrame:
    """Which past requests of each user a limit of ``limit`` per ``hours`` would have allowed.

    Every row of the event log is one request. Refused requests don't use up the limit.
    """
    return replay_limit(_t(spark, data_dir, "events"), "user_id", "ts", "event_id", limit, hours)

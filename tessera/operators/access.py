"""Role-based access: seeded grants, effective permissions, policies and role changes.

Users carry their role names in an array column. The grant table is a fixed
product table (four roles, at most fourteen permissions each), so it is the
one side here that is always broadcast; every other join is by key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import cipher
from tessera.functions.text import is_blank, norm, norm_upper
from tessera.operators.sequential import fixed_point

RESOURCES = ["User", "Content", "Role"]
CRUD = ["Create", "Read", "Update", "Delete"]

# The fourteen seeded permissions: CRUD on User, Content and Role, plus these two.
EXTRA_PERMISSIONS = [("Content", "Publish"), ("Audit", "Read")]

# Seeded roles and the permission rule of each: "*" means any resource or action.
ROLE_RULES = [
    ("Administrator", "*", "*"),
    ("Editor", "Content", "*"),
    ("Author", "Content", "Create"),
    ("Author", "Content", "Read"),
    ("Author", "Content", "Update"),
    ("Viewer", "*", "Read"),
]
SEEDED_ROLES = ["Administrator", "Editor", "Author", "Viewer"]


def permissions(spark: SparkSession) -> DataFrame:
    rows = [(r, a) for r in RESOURCES for a in CRUD] + EXTRA_PERMISSIONS
    return spark.createDataFrame(rows, "resource string, action string")


def grant_rows() -> list[tuple[str, str, str]]:
    """(role, resource, action) of the seeded roles, the wildcard rules expanded.

    A fixed table of at most roles x permissions rows, expanded once here so
    no plan needs a theta or cross join against the rule table.
    """
    catalog = [(r, a) for r in RESOURCES for a in CRUD] + EXTRA_PERMISSIONS
    return sorted({(role, res, act) for role, r, a in ROLE_RULES for res, act in catalog
                   if r in ("*", res) and a in ("*", act)})


def _inline(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table as a JVM-side inline expression on one row."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def grants(spark: SparkSession) -> DataFrame:
    """(role, permission) for the seeded roles, one row per distinct pair."""
    rows = [(role, f"{res}:{act}") for role, res, act in grant_rows()]
    return _inline(spark, rows, ["role", "permission"])


def user_roles(users: DataFrame) -> DataFrame:
    """(user_id, role) links, one per distinct role name a user holds."""
    return users.select("user_id", F.explode(F.array_distinct("roles")).alias("role")).filter(
        F.col("role").isNotNull())


def role_catalog(users: DataFrame) -> DataFrame:
    """Each role, seeded or held by a user, with its sorted permissions and holder count.

    ``permissions`` is an array of (resource, action) structs, empty for a role
    name no rule grants anything; ``holders`` counts distinct users holding it.
    The per-role distinct count runs as a two-step aggregate over (role, user),
    so a role held by most users does not land in one task.
    """
    spark = users.sparkSession
    nested = (_inline(spark, grant_rows(), ["role", "resource", "action"])
              .groupBy("role").agg(F.array_sort(F.collect_list(F.struct("resource", "action")))
                                   .alias("permissions")))
    held = user_roles(users).groupBy("role").agg(F.countDistinct("user_id").alias("holders"))
    seeded = spark.createDataFrame([(r,) for r in SEEDED_ROLES], "role string")
    empty = F.array().cast("array<struct<resource:string,action:string>>")
    # The seeded grant table has one row per seeded role: a fixed, bounded broadcast.
    return (seeded.join(held, "role", "full").join(F.broadcast(nested), "role", "left")
            .select("role", F.coalesce("permissions", empty).alias("permissions"),
                    F.coalesce("holders", F.lit(0)).cast("long").alias("holders")))


def effective_permissions(users: DataFrame) -> DataFrame:
    """Distinct ``Resource:Action`` per user through any known role."""
    g = F.broadcast(grants(users.sparkSession))
    return user_roles(users).join(g, "role").select("user_id", "permission").distinct()


def holders(users: DataFrame, permission: str) -> DataFrame:
    """Ids of users holding ``permission``."""
    return (effective_permissions(users).filter(F.col("permission") == permission)
            .select("user_id").distinct())


def authorize(requests: DataFrame, users: DataFrame, permission: str) -> DataFrame:
    """``requests`` with ``allowed``: the user exists and holds ``permission``."""
    h = holders(users, permission).withColumn("allowed", F.lit(True))
    return (requests.join(h, "user_id", "left")
            .withColumn("allowed", F.coalesce("allowed", F.lit(False))))


def visible(contents: DataFrame, user_id: int | None) -> DataFrame:
    """Read policy: published rows, and the user's own rows in any status."""
    uid = -1 if user_id is None else user_id
    return contents.filter((norm("status") == "published")
                           | F.coalesce(F.col("author_id") == F.lit(uid), F.lit(False)))


def record_id(image: str, key: str = "id") -> F.Column:
    """The integer ``key`` of a JSON image; null when absent, not integral or unparsable."""
    return F.expr(f"try_cast(get_json_object(`{image}`, '$.{key}') AS BIGINT)")


def owner_or_permission(changes: DataFrame, contents: DataFrame, users: DataFrame,
                        permission: str | None) -> DataFrame:
    """``changes`` (user_id, content_id) with ``allowed``: the row exists and the actor
    owns it, or holds ``permission`` when one is given. A null actor is refused."""
    owners = contents.select("content_id", F.col("author_id").alias("_owner"),
                             F.lit(True).alias("_row"))
    j = changes.join(owners, "content_id", "left")
    exists = F.coalesce(F.col("_row"), F.lit(False))
    owns = F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False))
    grant = F.lit(False)
    if permission is not None:
        h = holders(users, permission).select("user_id", F.lit(True).alias("_holds"))
        j = j.join(h, "user_id", "left")
        grant = F.coalesce(F.col("_holds"), F.lit(False))
    allowed = F.col("user_id").isNotNull() & exists & (owns | grant)
    return j.withColumn("allowed", allowed).drop("_owner", "_row", "_holds")


class RoleChange(NamedTuple):
    links: DataFrame     # user_id, role after the change
    report: DataFrame    # one row per request


def assign_roles(links: DataFrame, requests: DataFrame, known_roles: list[str]) -> RoleChange:
    """Add (user_id, role) requests unless already held or the role is unknown."""
    known = F.col("role").isin(*known_roles)
    held = links.select("user_id", "role", F.lit(True).alias("_held"))
    report = (requests.join(held, ["user_id", "role"], "left")
              .withColumn("added", known & F.col("_held").isNull()).drop("_held"))
    new = report.filter("added").select("user_id", "role")
    return RoleChange(links.unionByName(new), report)


def revoke_roles(links: DataFrame, requests: DataFrame) -> RoleChange:
    """Remove (user_id, role) requests; report whether each pair was held."""
    held = links.select("user_id", "role", F.lit(True).alias("_held")).distinct()
    report = (requests.distinct().join(held, ["user_id", "role"], "left")
              .withColumn("removed", F.col("_held").isNotNull()).drop("_held"))
    return RoleChange(links.join(requests, ["user_id", "role"], "left_anti"), report)


def create_roles(spark: SparkSession, requests: DataFrame, existing: list[str]) -> DataFrame:
    """Requests (role, permissions) with ``created``: the name is non-empty and unused,
    counting earlier requests of the same batch (the first spelling wins)."""
    first = F.min("_seq").over(Window.partitionBy("role"))
    r = requests.withColumn("_seq", F.monotonically_increasing_id())
    taken = F.col("role").isin(*existing)
    return (r.withColumn("_first", first)
            .withColumn("created", ~is_blank("role") & ~taken & (F.col("_seq") == F.col("_first")))
            .drop("_seq", "_first"))


class RoleState(NamedTuple):
    roles: DataFrame       # role, permission: all roles with their grants; null for a role without any
    before: DataFrame      # user_id, role at the start
    links: DataFrame       # user_id, role after the last request
    refused: DataFrame     # requests that changed nothing


def process_requests(users: DataFrame, requests: DataFrame) -> RoleState:
    """Apply CREATE, ASSIGN and REVOKE requests as if one at a time, by (requested_at, request_id).

    No request needs the whole history. The first CREATE of a new name makes the role. After
    that, what a user holds depends only on the last request for the same user and role.
    """
    spark = users.sparkSession
    asked = requests.withColumn("_action", norm_upper("action")).withColumn("_at", F.struct("requested_at", "request_id"))
    creates = asked.filter((F.col("_action") == "CREATE") & F.col("role").isNotNull() & ~F.col("role").isin(*SEEDED_ROLES))
    made = creates.groupBy("role").agg(F.min(F.struct("_at", "permissions")).alias("_first")).select(
        "role", F.col("_first._at").alias("_made"), "_first.permissions")
    catalog = [f"{r}:{a}" for r in RESOURCES for a in CRUD] + [":".join(p) for p in EXTRA_PERMISSIONS]
    valid = F.array_intersect("permissions", F.array(*[F.lit(p) for p in catalog]))
    roles = grants(spark).unionByName(made.select("role", F.explode_outer(valid).alias("permission")))

    before = user_roles(users).filter(F.col("role").isin(*SEEDED_ROLES))
    known = (asked.filter(F.col("_action").isin("ASSIGN", "REVOKE"))
             .join(users.select("user_id").distinct(), "user_id", "left_semi")
             .join(made.select("role", "_made"), "role", "left")
             .filter(F.col("role").isin(*SEEDED_ROLES) | (F.col("_made") < F.col("_at")))
             .join(before.withColumn("_held", F.lit(True)), ["user_id", "role"], "left"))
    gives = F.col("_action") == "ASSIGN"
    holds = F.coalesce(F.lag(gives).over(Window.partitionBy("user_id", "role").orderBy("_at")), "_held", F.lit(False))
    changes = known.withColumn("_applied", gives != holds).filter("_applied")
    last = known.groupBy("user_id", "role").agg(F.max_by(gives, "_at").alias("_holds"))
    links = (before.join(last, ["user_id", "role"], "left_anti")
             .unionByName(last.filter("_holds").select("user_id", "role")))
    applied = changes.select("request_id").unionByName(made.select("_made.request_id"))
    refused = requests.join(applied, "request_id", "left_anti")
    return RoleState(roles, before, links, refused)


def permission_changes(state: RoleState) -> DataFrame:
    """(user_id, permission, change): what users hold only after the requests (gained) or only before (lost)."""
    had, has = (links.join(state.roles.filter(F.col("permission").isNotNull()), "role").select("user_id", "permission").distinct()
                for links in (state.before, state.links))
    both = ["user_id", "permission"]
    return (has.join(had, both, "left_anti").withColumn("change", F.lit("gained"))
            .unionByName(had.join(has, both, "left_anti").withColumn("change", F.lit("lost"))))


# --- bulk registration ------------------------------------------------------------------------------

class Registration(NamedTuple):
    decisions: DataFrame   # user_id, accepted, reason
    users: DataFrame       # accepted users with encrypted personal data
    links: DataFrame       # user_id, role
    rejected: DataFrame    # rejected requests as they arrived
    rounds: int


def _first_accepted(state: DataFrame, reqs: DataFrame, key: str) -> DataFrame:
    return (reqs.join(state.filter("ok"), "user_id")
            .filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("_order").alias(f"_first_{key}")))


def register_users(requests: DataFrame, master_key: str = cipher.DEFAULT_KEY,
                   role: str = "Author") -> Registration:
    """Accept sign-ups in (created_at, user_id) order, serially exact.

    A request is accepted unless a field is blank, or an earlier *accepted*
    request took its username or email. Acceptance depends on earlier
    decisions only, so iterating "no earlier accepted clash" from an optimistic
    start fixes at least the earliest wrong decision per round and stops at the
    serial answer. Each round is two grouped minima and two key joins.
    """
    missing = is_blank("username") | is_blank("email") | is_blank("full_name")
    reqs = (requests.withColumn("_order", F.struct("created_at", "user_id"))
            .withColumn("_valid", ~missing).checkpoint())
    keyed = reqs.select("user_id", "_order", "_valid", "username", "email")
    state0 = keyed.select("user_id", F.col("_valid").alias("ok"))

    def step(state: DataFrame) -> DataFrame:
        fu = _first_accepted(state, keyed, "username")
        fe = _first_accepted(state, keyed, "email")
        j = keyed.join(fu, "username", "left").join(fe, "email", "left")
        clash = (F.coalesce(F.col("_first_username") < F.col("_order"), F.lit(False))
                 | F.coalesce(F.col("_first_email") < F.col("_order"), F.lit(False)))
        return j.select("user_id", (F.col("_valid") & ~clash).alias("ok"))

    decided, rounds = fixed_point(step, state0, ["user_id"])
    decisions = (reqs.join(decided, "user_id")
                 .select("user_id", F.col("ok").alias("accepted"),
                         F.when(~F.col("_valid"), "missing").when(~F.col("ok"), "taken")
                         .alias("reason")))
    accepted = reqs.join(decided.filter("ok"), "user_id", "left_semi").drop("_order", "_valid")
    users = (accepted.withColumn("ssn", cipher.encrypt("ssn", master_key))
             .withColumn("phone", cipher.encrypt("phone", master_key))
             .withColumn("roles", F.array(F.lit(role))))
    links = accepted.select("user_id", F.lit(role).alias("role"))
    rejected = reqs.join(decided.filter(~F.col("ok")), "user_id", "left_semi").drop("_order", "_valid")
    return Registration(decisions, users, links, rejected, rounds)

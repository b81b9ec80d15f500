"""Content jobs: slugs, tags, ingest, feeds, details, deletion and edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean, is_blank, norm, slug
from tessera.operators import access, audit, content, editing
from tessera.operators.access import record_id
from tessera.operators.ordering import sequence_numbers
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, stored

ARRIVAL = ["created_at", "content_id"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL slug of every article title."""
    return _t(spark, data_dir, "articles").select("content_id", slug("title").alias("slug"))


def unique_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first free slug of each titled article, in arrival order."""
    return content.unique_slugs(_t(spark, data_dir, "articles"), "content_id", slug("title"), ARRIVAL)


def attach_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag table keyed by slug and deduplicated article links, both stored."""
    out = out_dir or new_run_dir(spark, "attach_tags")
    links = content.tag_links(_t(spark, data_dir, "articles"))
    links.write.mode("overwrite").parquet(f"{out}/content_tags")
    linked = spark.read.parquet(f"{out}/content_tags")
    linked.select("tag_slug", "tag_name").distinct().write.mode("overwrite").parquet(f"{out}/tags")
    return linked


# The slug rule in SQL: lower-case, fold, then trim edge white space.
_SLUG_SQL = ("regexp_replace(translate(lower({c}), ' áéíóúñ', '-aeioun'), "
             "'^[\\s\u00a0\u2000-\u200b\u3000]+|[\\s\u00a0\u2000-\u200b\u3000]+$', '', 'g')")

SLUGIFY_SQL = f"SELECT content_id, {_SLUG_SQL.format(c='title')} AS slug FROM articles"

# Tag links in SQL: e explodes the lists, n names each slug by its first spelling, l links.
_TAG_CTES = f"""
e AS (SELECT * FROM (SELECT content_id, created_at, unnest(tags) AS name,
                            generate_subscripts(tags, 1) AS pos FROM articles)
      WHERE name IS NOT NULL),
s AS (SELECT *, {_SLUG_SQL.format(c='name')} AS tag_slug FROM e),
n AS (SELECT tag_slug, arg_min(name, (created_at, content_id, pos)) AS tag_name FROM s GROUP BY tag_slug),
l AS (SELECT DISTINCT s.content_id, s.tag_slug, n.tag_name FROM s JOIN n USING (tag_slug)),
t AS (SELECT content_id, list(tag_name ORDER BY tag_slug) AS tags FROM l GROUP BY content_id)
"""

ATTACH_TAGS_SQL = "WITH " + _TAG_CTES + "SELECT content_id, tag_slug, tag_name FROM l"


def content_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = "1") -> DataFrame:
    """Treat the articles as create requests: check, store drafts, tag them and log inserts.

    Stores contents, tags, content_tags, rejected requests and the INSERT audit rows of this ``run``.
    """
    out = out_dir or new_run_dir(spark, "content_ingest")
    req = _t(spark, data_dir, "articles")
    users = _t(spark, data_dir, "app_users")
    checked = access.authorize(req.withColumn("user_id", F.col("author_id")), users,
                               "Content:Create")
    reason = (F.when(~F.col("allowed"), "forbidden")
              .when(is_blank("title") | is_blank("body"), "invalid"))
    checked = checked.withColumn("reason", reason).drop("user_id", "allowed").checkpoint()
    ok = checked.filter(F.col("reason").isNull()).drop("reason")
    slugs = content.unique_slugs(ok, "content_id", slug("title"), ARRIVAL)
    drafts = (ok.join(slugs, "content_id")
              .withColumn("status", F.lit("Draft"))
              .withColumn("published_at", F.lit(None).cast("timestamp_ntz")))
    drafts.write.mode("overwrite").parquet(f"{out}/contents")
    contents = spark.read.parquet(f"{out}/contents")
    links = content.tag_links(contents)
    links.write.mode("overwrite").parquet(f"{out}/content_tags")
    links.select("tag_slug", "tag_name").distinct().write.mode("overwrite").parquet(f"{out}/tags")
    (req.join(checked.filter(F.col("reason").isNotNull()), "content_id", "left_semi")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    log = audit.inserts(contents, "content_id", "contents", F.col("author_id"))
    audit.append_run(log, f"{out}/audit_log", run)
    return (checked.select("content_id", F.col("reason"))
            .join(contents.select("content_id", "slug", "status"), "content_id", "left")
            .select("content_id", F.col("reason").isNull().alias("accepted"), "reason", "slug",
                    "status"))


def _feed_columns(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    links = content.tag_links(_t(spark, data_dir, "articles"))
    return content.with_author_and_tags(rows, _t(spark, data_dir, "app_users"), links)


def _positioned(df: DataFrame) -> DataFrame:
    numbered = sequence_numbers(df, [F.col("created_at").desc(), F.col("content_id").desc()],
                                "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def content_feed(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Visible articles newest first, with author username and tag names."""
    rows = access.visible(_t(spark, data_dir, "articles"), user_id)
    feed = _positioned(_feed_columns(spark, data_dir, rows))
    return feed.select("position", "content_id", "title", "author_username", "tags", "created_at")


CONTENT_FEED_SQL = "WITH " + _TAG_CTES + """,
v AS (SELECT * FROM articles WHERE lower(trim(status)) = 'published' OR author_id = -1)
SELECT CAST(row_number() OVER (ORDER BY v.created_at DESC, v.content_id DESC) AS INTEGER) AS position,
       v.content_id, v.title, coalesce(u.username, 'Unknown') AS author_username,
       coalesce(t.tags, []) AS tags, v.created_at
FROM v LEFT JOIN app_users u ON u.user_id = v.author_id LEFT JOIN t ON t.content_id = v.content_id
"""


def author_contents(spark: SparkSession, data_dir: str, author_id: int = 1) -> DataFrame:
    """One author's articles in any status, newest first."""
    rows = _t(spark, data_dir, "articles").filter(F.col("author_id") == author_id)
    feed = _positioned(_feed_columns(spark, data_dir, rows))
    return feed.select("position", "content_id", "title", "status", "author_username", "tags")


AUTHOR_CONTENTS_SQL = "WITH " + _TAG_CTES + """,
v AS (SELECT * FROM articles WHERE author_id = 1)
SELECT CAST(row_number() OVER (ORDER BY v.created_at DESC, v.content_id DESC) AS INTEGER) AS position,
       v.content_id, v.title, v.status, coalesce(u.username, 'Unknown') AS author_username,
       coalesce(t.tags, []) AS tags
FROM v LEFT JOIN app_users u ON u.user_id = v.author_id LEFT JOIN t ON t.content_id = v.content_id
"""


def content_details(spark: SparkSession, data_dir: str, ids: list[int] | None = None,
                    user_id: int | None = None) -> DataFrame:
    """Requested visible articles with nested author and tags."""
    articles = _t(spark, data_dir, "articles")
    if ids is None:
        wanted = articles.select("content_id").orderBy("content_id").limit(3)
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "content_id long")
    rows = access.visible(articles, user_id).join(wanted, "content_id", "left_semi")
    users = _t(spark, data_dir, "app_users").select(
        F.col("user_id").alias("author_id"), F.struct(F.col("user_id").alias("id"), "username")
        .alias("author"))
    links = content.tag_links(articles)
    return (rows.drop("tags").join(users, "author_id", "left")
            .join(content.tags_of(links), "content_id", "left")
            .select("content_id", "title", "body", "status", "author",
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))


CONTENT_DETAILS_SQL = "WITH " + _TAG_CTES + """,
v AS (SELECT * FROM articles WHERE (lower(trim(status)) = 'published' OR author_id = -1)
      AND content_id IN (SELECT content_id FROM articles ORDER BY content_id LIMIT 3))
SELECT v.content_id, v.title, v.body, v.status,
       CASE WHEN u.user_id IS NULL THEN NULL ELSE {'id': u.user_id, 'username': u.username} END AS author,
       coalesce(t.tags, []) AS tags
FROM v LEFT JOIN app_users u ON u.user_id = v.author_id LEFT JOIN t ON t.content_id = v.content_id
"""


def delete_contents(spark: SparkSession, data_dir: str, actor: int = 1,
                    out_dir: str | None = None) -> DataFrame:
    """The actor deletes every archived article it may; links go, tags stay."""
    out = out_dir or new_run_dir(spark, "delete_contents")
    articles = _t(spark, data_dir, "articles")
    req = articles.filter(norm("status") == "archived").select(
        "content_id", F.lit(actor).cast("long").alias("user_id"))
    decided = (access.owner_or_permission(req, articles, _t(spark, data_dir, "app_users"),
                                          "Content:Delete")
               .select("content_id", F.col("allowed").alias("deleted")).checkpoint())
    gone = decided.filter("deleted").select("content_id")
    articles.join(gone, "content_id", "left_anti").write.mode("overwrite").parquet(f"{out}/contents")
    links = content.tag_links(articles)
    links.join(gone, "content_id", "left_anti").write.mode("overwrite").parquet(f"{out}/content_tags")
    links.select("tag_slug", "tag_name").distinct().write.mode("overwrite").parquet(f"{out}/tags")
    return decided


DELETE_CONTENTS_SQL = """
SELECT content_id, author_id IS NOT NULL AND author_id = 1
       OR EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = 1
                  AND (list_contains(u.roles, 'Administrator') OR list_contains(u.roles, 'Editor'))) AS deleted
FROM articles WHERE lower(trim(status)) = 'archived'
"""


def filter_text(spark: SparkSession, data_dir: str, pattern: str = "%seguridad%") -> DataFrame:
    """Articles whose title matches a case-sensitive LIKE pattern."""
    return (_t(spark, data_dir, "articles").filter(F.col("title").like(pattern))
            .select("content_id", "title"))


FILTER_TEXT_SQL = "SELECT content_id, title FROM articles WHERE title LIKE '%seguridad%'"


def _logged_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content updates from the audit log: actor, time, target id and the new image."""
    log = _t(spark, data_dir, "audit_trail").filter(
        (F.col("table_name") == "contents") & (F.col("operation") == "UPDATE"))
    rid = F.when(F.col("old_values").isNotNull(), record_id("old_values")).otherwise(
        record_id("new_values"))
    return log.select("audit_id", "user_id", "logged_at", rid.alias("content_id"), "new_values")


def patch_contents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the logged content updates as partial edits of the articles.

    Each authorized edit (owner or Content:Update) supplies the title and body that
    its image names and that are not blank, its summary and its tag list. The newest value of each wins.
    Only retitled articles get another slug. Stores the edited contents; returns one row
    per article edited.
    """
    out = out_dir or new_run_dir(spark, "patch_contents")
    articles = _t(spark, data_dir, "articles")
    edits = access.owner_or_permission(_logged_edits(spark, data_dir), articles,
                                       _t(spark, data_dir, "app_users"), "Content:Update")
    title, body, summary, tags = (F.get_json_object("new_values", f"$.{f}") for f in ("title", "body", "summary", "tags"))
    patches = edits.filter("allowed").select(
        "content_id", "logged_at", "audit_id", F.when(~is_blank(title), title).alias("title"),
        F.when(~is_blank(body), body).alias("body"), summary.alias("summary"), F.from_json(tags, "array<string>").alias("tags"))
    slugs = content.unique_slugs(articles, "content_id", slug("title"), ARRIVAL)
    current = articles.join(slugs, "content_id", "left")
    content.apply_patches(current, patches, ["title", "body", "summary", "tags"], ARRIVAL).write.mode("overwrite").parquet(out)
    return (spark.read.parquet(out).join(patches.select("content_id"), "content_id", "left_semi")
            .select("content_id", "title", "slug", "updated_at"))


def set_publication(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay logged status changes to Published or Draft as publish and unpublish actions.

    Authorized actions (owner or Content:Publish) apply in log order: the last
    one decides the status; publish stamps published_at and updated_at (even
    when already published); unpublish returns to Draft and keeps published_at.
    """
    out = out_dir or new_run_dir(spark, "set_publication")
    articles = _t(spark, data_dir, "articles")
    status = norm(F.get_json_object("new_values", "$.status"))
    actions = (_logged_edits(spark, data_dir)
               .withColumn("action", F.when(status == "published", "publish")
                           .when(status == "draft", "unpublish"))
               .filter(F.col("action").isNotNull()))
    allowed = access.owner_or_permission(actions, articles, _t(spark, data_dir, "app_users"),
                                         "Content:Publish").filter("allowed")
    per = allowed.groupBy("content_id").agg(
        F.max_by("action", F.struct("logged_at", "audit_id")).alias("last_action"),
        F.max(F.when(F.col("action") == "publish", F.col("logged_at"))).alias("published"),
        F.max("logged_at").alias("stamp"))
    result = (articles.join(per, "content_id", "left")
              .withColumn("status", F.when(F.col("last_action") == "publish", "Published")
                          .when(F.col("last_action") == "unpublish", "Draft")
                          .otherwise(F.col("status")))
              .withColumn("published_at", F.coalesce("published", "published_at"))
              .withColumn("updated_at", F.coalesce("stamp", "updated_at")))
    result.drop("last_action", "published", "stamp").write.mode("overwrite").parquet(out)
    return (spark.read.parquet(out).join(per.select("content_id"), "content_id", "left_semi")
            .select("content_id", "status", "published_at", "updated_at"))


def replace_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every article's tag list and replace its links with the cleaned list.

    A request per article carries its tags trimmed with blanks dropped; a null
    list keeps the links, an empty list clears them. Stores links and tags;
    returns the new links.
    """
    out = out_dir or new_run_dir(spark, "replace_tags")
    articles = _t(spark, data_dir, "articles")
    cleaned = F.filter(F.transform("tags", lambda t: clean(t)),
                       lambda t: t.isNotNull() & (t != F.lit("")))
    requests = articles.select("content_id", "created_at", cleaned.alias("tags"))
    change = content.replace_tags(content.tag_links(articles), requests)
    change.links.write.mode("overwrite").parquet(f"{out}/content_tags")
    change.tags.write.mode("overwrite").parquet(f"{out}/tags")
    return spark.read.parquet(f"{out}/content_tags")


def process_content_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = "1") -> DataFrame:
    """Apply the queued edits, publications, withdrawals and deletions to the articles, in order.

    Stores contents, tags, content_tags, refused requests, and an audit row per changed article for this ``run``.
    """
    out = out_dir or new_run_dir(spark, "process_content_requests")
    articles = _t(spark, data_dir, "articles")
    slugs = content.unique_slugs(articles, "content_id", slug("title"), ARRIVAL)
    before = stored(articles.join(slugs, "content_id", "left"), "before")
    edited = editing.process_requests(before, _t(spark, data_dir, "content_requests"), _t(spark, data_dir, "app_users"))
    edited.contents.write.mode("overwrite").parquet(f"{out}/contents")
    edited.refused.write.mode("overwrite").parquet(f"{out}/refused")
    contents = spark.read.parquet(f"{out}/contents")
    links = content.tag_links(contents)
    links.write.mode("overwrite").parquet(f"{out}/content_tags")
    # Tags stay when nobody uses them any more.
    (links.select("tag_slug", "tag_name").unionByName(content.tag_links(before).select("tag_slug", "tag_name"))
     .groupBy("tag_slug").agg(F.min("tag_name").alias("tag_name")).write.mode("overwrite").parquet(f"{out}/tags"))
    audit.append_run(audit.capture_changes(before, contents, "content_id", "contents"), f"{out}/audit_log", run)
    tags = F.array_sort(F.array_distinct(F.transform(F.filter("tags", lambda t: t.isNotNull()), slug)))
    return contents.select("content_id", "title", "slug", "body", "summary", "status", "published_at", "updated_at",
                           F.coalesce(tags, F.array().cast("array<string>")).alias("tags"))


def search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each word stands in the title, summary and body of each article.

    Stored in order of the words, so a lookup reads the few files and row groups that hold its word.
    """
    out = f"{out_dir or new_run_dir(spark, 'search_index')}/terms"
    (content.article_words(_t(spark, data_dir, "articles"), "content_id").select("content_id", F.explode("words").alias("term"))
     .groupBy("term", "content_id").agg(F.count("*").alias("occurrences"))
     .repartitionByRange("term", "content_id").sortWithinPartitions("term", "content_id")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


SEARCH_INDEX_SQL = r"""
SELECT term, content_id, count(*) AS occurrences
FROM (SELECT content_id, unnest(regexp_extract_all(strip_accents(lower(concat_ws(chr(10), title, summary, body))),
                                                   '[\p{L}\p{Nd}]+')) AS term FROM articles)
GROUP BY ALL
"""


#: What readers of the site often look for.
SEARCHES = ("seguridad de datos", "AUDITORIA año", "informe gestión")


def search_articles(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` most relevant published articles for each of several searches, in any case and with or without accents."""
    published = _t(spark, data_dir, "articles").filter(norm("status") == "published")
    return content.best_matches(published, spark.createDataFrame([(s,) for s in searches], "search string"), k)


SEARCH_ARTICLES_SQL = r"""
WITH q AS (SELECT search, unnest(list_distinct(regexp_extract_all(strip_accents(lower(search)), '[\p{L}\p{Nd}]+'))) AS term
           FROM (VALUES ('seguridad de datos'), ('AUDITORIA año'), ('informe gestión')) v(search)),
a AS (SELECT content_id, regexp_extract_all(strip_accents(lower(concat_ws(chr(10), title, summary, body))), '[\p{L}\p{Nd}]+') AS words
      FROM articles WHERE lower(trim(status)) = 'published'),
t AS (SELECT count(*) AS articles, avg(len(words)) AS mean_length FROM a),
f AS (SELECT content_id, len(words) AS length, term, len(list_filter(words, lambda w: w = term)) AS f
      FROM a, (SELECT DISTINCT term FROM q) WHERE list_contains(words, term)),
n AS (SELECT term, count(*) AS n FROM f GROUP BY term),
s AS (SELECT search, content_id,
             round(sum(ln(1 + (articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
      FROM q JOIN f USING (term) JOIN n USING (term), t GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, content_id) AS INTEGER) AS position, content_id, score
FROM s QUALIFY position <= 10
"""

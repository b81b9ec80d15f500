import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import search_words, slug
from tessera.operators import content as ops
from tessera.plans import content as c
from tests.oracle import assert_same

CASES = [
    (c.slugify, c.SLUGIFY_SQL),
    (c.search_index, c.SEARCH_INDEX_SQL),
    (c.attach_tags, c.ATTACH_TAGS_SQL),
    (c.content_feed, c.CONTENT_FEED_SQL),
    (c.author_contents, c.AUTHOR_CONTENTS_SQL),
    (c.content_details, c.CONTENT_DETAILS_SQL),
    (c.delete_contents, c.DELETE_CONTENTS_SQL),
    (c.filter_text, c.FILTER_TEXT_SQL),
    (c.search_articles, c.SEARCH_ARTICLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, data_root + "/odd"), data_root + "/odd", sql)


def test_slug_examples(spark):
    df = spark.createDataFrame([("Mi Primer Artículo",), (" Mi Primer Artículo (Ñü) ",), (None,)], "t string")
    assert [r[0] for r in df.select(slug("t")).collect()] == [
        "mi-primer-articulo", "-mi-primer-articulo-(nü)-", None]


def _serial_slugs(bases):
    taken, out = set(), []
    for b in bases:
        cand, k = b, 0
        while cand in taken:
            k += 1
            cand = f"{b}-{k}"
        taken.add(cand)
        out.append(cand)
    return out


def test_unique_slug_rule(spark):
    t0 = dt.datetime(2024, 1, 1)
    titles = ["a", "a", "a 1", "b", "b", "b", "c-2", "c", "c", "c"]
    rows = [(i, t, t0 + dt.timedelta(minutes=i)) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "content_id long, title string, created_at timestamp_ntz")
    got = ops.unique_slugs(df, "content_id", slug("title"), ["created_at", "content_id"])
    want = _serial_slugs([t.replace(" ", "-") for t in titles])
    assert [r.slug for r in got.orderBy("content_id").collect()] == want
    assert want[:3] == ["a", "a-1", "a-1-1"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_slugs_are_serial(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT content_id, {c._SLUG_SQL.format(c='title')} FROM '{d}/articles.parquet' "
                      "WHERE title IS NOT NULL ORDER BY created_at, content_id").fetchall()
    want = dict(zip([r[0] for r in rows], _serial_slugs([r[1] for r in rows])))
    got = {r.content_id: r.slug for r in c.unique_slugs(spark, d).collect()}
    assert got == want


def test_ingest(spark, sf01, tmp_path):
    out = str(tmp_path / "i")
    got = c.content_ingest(spark, sf01, out)
    rows = got.collect()
    ok = [r for r in rows if r.accepted]
    assert ok and all(r.status == "Draft" and r.slug for r in ok)
    assert len({r.slug for r in ok}) == len(ok)
    assert {r.reason for r in rows if not r.accepted} <= {"forbidden", "invalid"}
    log = spark.read.parquet(f"{out}/audit_log")
    assert log.count() == len(ok) and log.filter("operation != 'INSERT'").count() == 0
    c.content_ingest(spark, sf01, out).collect()
    assert spark.read.parquet(f"{out}/audit_log").count() == len(ok)


def test_patches_change_only_what_they_name(spark):
    """Articles and patches made up for the test."""
    t = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    stored = spark.createDataFrame(
        [(1, "a", "x", "s1", ["p"], "a", t[0], t[0]), (2, "a", "y", None, ["q"], "a-1", t[1], t[1]),
         (3, "b", "z", None, None, "b", t[2], t[2]), (4, "c", "w", None, None, "c", t[3], t[3])],
        "content_id long, title string, body string, summary string, tags array<string>, slug string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    patches = spark.createDataFrame(
        [(1, t[4], 1, "new", None, None, None), (3, t[5], 2, "A", "old", "s3", []), (3, t[6], 3, None, "later", None, None),
         (4, t[7], 4, "C", None, "s4", ["r"])],
        "content_id long, logged_at timestamp_ntz, audit_id long, title string, body string, summary string, tags array<string>")
    got = ops.apply_patches(stored, patches, ["title", "body", "summary", "tags"], ["created_at", "content_id"])
    fields = ("content_id", "title", "body", "summary", "tags", "slug", "updated_at")
    assert sorted(tuple(r[f] for f in fields) for r in got.collect()) == [
        (1, "new", "x", "s1", ["p"], "new", t[4]), (2, "a", "y", None, ["q"], "a-1", t[1]),
        (3, "A", "later", "s3", [], "a", t[6]), (4, "C", "w", "s4", ["r"], "c", t[7])]


def test_edits(spark, sf01, tmp_path):
    p = c.patch_contents(spark, sf01, str(tmp_path / "p"))
    assert p.count() > 0
    stored = spark.read.parquet(str(tmp_path / "p"))
    assert stored.count() == spark.read.parquet(f"{sf01}/articles.parquet").count()
    s = c.set_publication(spark, sf01, str(tmp_path / "s"))
    assert s.filter(F.col("status").isin("Published", "Draft")).count() == s.count()
    r = c.replace_tags(spark, sf01, str(tmp_path / "r"))
    assert r.filter(F.col("tag_name") != F.trim("tag_name")).count() == 0


def test_search_words_ignore_case_and_accents(spark):
    df = spark.createDataFrame([("Año AÑO an\u0303o, x_2 ½٣",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(search_words("t")).collect()] == [["ano", "ano", "ano", "x", "2", "٣"], [], []]


def test_search_ranks_by_relevance(spark):
    # Made-up articles: a repeated word, a rare word, a word in another case and accent, and one without text.
    articles = spark.createDataFrame(
        [(1, "Año nuevo", None, "datos datos"), (2, "datos", "uno dos tres cuatro", ""), (3, None, None, None), (4, "ANO", "", None), (5, "ano", "", None)],
        "content_id long, title string, summary string, body string")
    searches = spark.createDataFrame([("Datos, datos",), ("año",), ("!?",), ("nada",)], "search string")
    got = sorted((r.search, r.position, r.content_id) for r in ops.best_matches(articles, searches, 2).collect())
    assert got == [("Datos, datos", 1, 1), ("Datos, datos", 2, 2), ("año", 1, 4), ("año", 2, 5)]
    assert ops.best_matches(articles, searches.where("search = '!?'"), 2).count() == 0
    assert ops.best_matches(articles.limit(0), searches, 2).count() == 0


def test_long_articles_are_split_into_words_part_by_part(spark):
    body = " ".join(f"Año{n}, más" for n in range(20_000))
    articles = spark.createDataFrame([(1, "Título", None, body), (2, None, None, None)], "content_id long, title string, summary string, body string")
    rows = ops.article_words(articles, "content_id").collect()
    assert max(len(r.words) for r in rows) < 1000
    assert [r.words for r in rows if r.content_id == 2] == [[]]
    assert [w for r in rows if r.content_id == 1 for w in r.words] == ["titulo"] + [w for n in range(20_000) for w in (f"ano{n}", "mas")]

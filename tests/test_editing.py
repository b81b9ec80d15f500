"""The queue of content requests against a plain loop that applies them one by one."""

import json
import os

import duckdb
import pytest

from tessera.operators.editing import SlugRegister
from tessera.plans import content
from tests.test_content import _serial_slugs


def _table(data, name, order="1"):
    rel = duckdb.sql(f"SELECT * FROM '{data}/{name}.parquet' ORDER BY {order}")
    return [dict(zip(rel.columns, row)) for row in rel.fetchall()]


def _slugs(data, table, column):
    sql = content._SLUG_SQL.format(c=column)
    return duckdb.sql(f"SELECT {sql} FROM (SELECT {column} FROM '{data}/{table}.parquet' ORDER BY requested_at, request_id)").fetchall()


def _tag_slugs(names):
    return duckdb.execute(f"SELECT {content._SLUG_SQL.format(c='t')} FROM (SELECT unnest(?::varchar[]) AS t)", [names]).fetchall()


def serial_requests(data, permissions):
    """Apply the requests in order: (articles left by id, refused request ids)."""
    articles = {}
    rows = _table(data, "articles", "created_at, content_id")
    bases = duckdb.sql(f"SELECT content_id, {content._SLUG_SQL.format(c='title')} FROM '{data}/articles.parquet' "
                       "WHERE title IS NOT NULL ORDER BY created_at, content_id").fetchall()
    slugs = dict(zip([r[0] for r in bases], _serial_slugs([r[1] for r in bases])))
    for row in rows:
        articles[row["content_id"]] = row | {"slug": slugs.get(row["content_id"])}
    refused = set()
    new_bases = _slugs(data, "content_requests", "title")
    for r, (base,) in zip(_table(data, "content_requests", "requested_at, request_id"), new_bases):
        action, article = r["action"].strip().upper(), articles.get(r["content_id"])
        needed = {"EDIT": "Content:Update", "PUBLISH": "Content:Publish", "UNPUBLISH": "Content:Publish", "DELETE": "Content:Delete"}.get(action)
        actor = r["actor_id"]
        if not needed or not article or actor is None or (article["author_id"] != actor and (actor, needed) not in permissions):
            refused.add(r["request_id"])
            continue
        if action == "DELETE":
            del articles[r["content_id"]]
            continue
        article["updated_at"] = r["requested_at"]
        if action == "PUBLISH":
            article.update(status="Published", published_at=r["requested_at"])
        elif action == "UNPUBLISH":
            article["status"] = "Draft"
        else:
            article.update({f: r[f] for f in ("title", "body") if r[f]})
            article.update({f: r[f] for f in ("summary", "tags") if r[f] is not None})
            if r["title"]:
                taken = {a["slug"] for a in articles.values() if a is not article}
                k, text = 0, base
                while text in taken:
                    k += 1
                    text = f"{base}-{k}"
                article["slug"] = text
    return articles, refused


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_apply_one_by_one(spark, data_root, tmp_path, folder):
    from tessera.plans import access
    data = os.path.join(data_root, folder)
    permissions = {tuple(r) for r in access.effective_permissions(spark, data).collect()}
    articles, refused = serial_requests(data, permissions)
    got = {r.content_id: r for r in content.process_content_requests(spark, data, str(tmp_path)).collect()}
    assert got.keys() == articles.keys()
    for key, want in articles.items():
        for field in ("title", "slug", "body", "summary", "status", "published_at", "updated_at"):
            assert getattr(got[key], field) == want[field], (key, field)
        assert got[key].tags == sorted({t for (t,) in _tag_slugs(want["tags"] or []) if t is not None}), key
    assert {r.request_id for r in spark.read.parquet(f"{tmp_path}/refused").collect()} == refused
    # One audit row per article that changed or went.
    before = {r["content_id"]: r for r in _table(data, "articles")}
    log = {r.content_id: r for r in spark.read.parquet(f"{tmp_path}/audit_log").collect()}
    fields = ("title", "body", "summary", "status", "tags", "published_at", "updated_at")
    touched = {k for k, old in before.items() if k not in articles or any(articles[k][f] != old[f] for f in fields)}
    assert touched and touched <= log.keys()
    assert all((k not in articles) == (r.operation == "DELETE") for k, r in log.items())
    assert all(json.loads(r.new_values)["title"] == articles[k]["title"] for k, r in log.items() if r.new_values)
    links = spark.read.parquet(f"{tmp_path}/content_tags")
    assert {(r.content_id, r.tag_slug) for r in links.collect()} == {(k, t) for k, r in got.items() for t in r.tags}
    tags = [r.tag_slug for r in spark.read.parquet(f"{tmp_path}/tags").collect()]
    assert len(tags) == len(set(tags)) and {t for r in got.values() for t in r.tags} <= set(tags)


def test_a_slug_is_free_again_after_its_article_moves():
    register = SlugRegister()
    assert [register.claim(n, "a") for n in (1, 2, 3)] == ["a", "a-1", "a-2"]
    assert register.claim(4, "a-1") == "a-1-1"
    assert register.claim(2, "b") == "b"
    assert register.claim(5, "a-1") == "a-1"       # given up by article 2
    register.release(1)
    register.release(5)
    assert [register.claim(n, "a") for n in (6, 7, 8)] == ["a", "a-1", "a-3"]
    assert register.claim(8, "a") == "a-3"         # its own slug counts as free

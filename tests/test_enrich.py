import datetime as dt
import hashlib
import json
import math

import duckdb
import pytest

from cyclotab.operators import enrich as EN
from cyclotab.plans import enrich_jobs as EJ
from cyclotab.plans import enrich_sql as ES
from cyclotab.sources.tables import read_table
from tests.oracle import assert_same


def _responses(d):
    con = duckdb.connect()
    return con.execute(f"SELECT response_id, service, query, requested_at, status, body "
                       f"FROM '{d}/api_responses.parquet'").fetchall()


def _usable_body(status, body):
    if status >= 400 or body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, dict) and isinstance(v.get("organic"), list):
        return v
    return None


def _str(x):
    return x if isinstance(x, str) else None


def test_dedup_links_equal_sequential_pass(spark, small_dir):
    # Made-up sites whose queries are the stored search queries themselves.
    resp = _responses(small_dir)
    queries = sorted({q for _, svc, q, *_ in resp if svc == "search"})
    sites = [(f"s{i}", queries[i:i + 3]) for i in range(0, len(queries) - 2, 2)]
    req = spark.createDataFrame([(k, "", "", q) for k, q in sites],
                                "country_key string, query_key string, key string, queries array<string>")
    got = {}
    for r in EN.dedup_links(req, read_table(spark, small_dir, "api_responses")).collect():
        got.setdefault(r["country_key"], []).append((r["pos"], r["query_no"], r["link"]))
    latest = {}
    for rid, svc, q, at, status, body in sorted(resp, key=lambda x: (x[3], x[0])):
        if svc == "search" and _usable_body(status, body) is not None:
            latest[q] = _usable_body(status, body)
    want = {}
    for key, qs in sites:
        seen, out = set(), []
        for qn, q in enumerate(qs, start=1):
            for e in (latest[q]["organic"][:5] if q in latest else []):
                if isinstance(e, dict) and isinstance(e.get("link"), str) and e["link"] and e["link"] not in seen:
                    seen.add(e["link"])
                    out.append((len(out) + 1, qn, e["link"]))
        if out:
            want[key] = out
    assert {k: sorted(v) for k, v in got.items()} == want


def test_request_key_is_sha256_prefix(spark):
    sites = spark.createDataFrame([("k", " Peru ", "H1", None)],
                                  "country_key string, country string, facility string, top_city string")
    r = EN.enrichment_requests(sites).collect()[0]
    assert r["query_key"] == "Peru|H1|"
    assert r["key"] == hashlib.sha256(b"Peru|H1|").hexdigest()[:16]
    assert r["queries"][0] == '"H1" radiopharmacy  Peru'


SQL_CASES = [
    (EJ.geocode_cache_latest_job, ES.GEOCODE_CACHE_LATEST_SQL),
    (EJ.truncate_blurbs_job, ES.TRUNCATED_BLURBS_SQL),
    (EJ.html_to_text_job, ES.PAGE_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_enrichment_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_refresh_lists_what_newer_responses_change(spark):
    """Made-up evidence of three sites; only one search has a response newer than what is stored."""
    day = [dt.datetime(2025, 1, d) for d in range(1, 10)]

    def item(link, title="t", position=1):
        return {"title": title, "link": link, "snippet": None, "position": position}

    def body(*items):
        return json.dumps({"organic": list(items)})

    result = "struct<title:string,link:string,snippet:string,position:int,source:string>"
    schema = (f"evidence_id long, key string, queries array<string>, results array<{result}>, "
              "page_texts array<struct<url:string,text:string>>, stored_at timestamp")
    old = [("t", "a", None, 1, "s"), ("t", "b", None, 1, "s"), ("again", "a", None, 9, "s"), ("t", None, None, 1, "s"), ("t", "", None, 1, "s")]
    stored = spark.createDataFrame([
        (1, "stale", ["q1", "q2"], old, [("a", "old text"), ("gone", "x")], day[3]),
        (2, "stale", ["q9"], [], [], day[5]),  # stored later, so it does not count
        (3, "fresh", ["q2"], old, [], day[3]), (4, "same", ["q3"], [("t", "c", None, 1, "s")], [("c", "text c")], day[3]),
        (5, "empty", [], [], [], day[0])], schema)
    responses = spark.createDataFrame([
        (1, "search", "q1", day[1], 200, body(item("a"), item("b"))), (2, "search", "q2", day[2], 200, body(item("b"))),
        (3, "search", "q1", day[6], 200, body(item("b", "new title"), item("d"))), (4, "search", "q2", day[7], 500, None),
        (5, "search", "q3", day[4], 200, body(item("c"))), (6, "search", "q9", day[8], 200, body())],
        "response_id long, service string, query string, requested_at timestamp, status int, body string")
    pages = spark.createDataFrame([(1, "b", 200, day[0], "<p>text b</p>"), (2, "c", 200, day[0], "text c"), (3, "d", 404, day[0], "no")],
                                  "fetch_id long, url string, status int, fetched_at timestamp, html string")
    got = {r["key"]: tuple(r)[1:] for r in EN.evidence_refresh(stored, responses, pages).collect()}
    assert got.keys() == {"stale", "same"}
    assert got["stale"] == (day[3], day[6], ["d"], ["a"], ["b"], ["b"], ["a", "gone"], [])
    assert got["same"] == (day[3], day[4], [], [], [], [], [], [])


def test_second_backfill_starts_from_the_first_ones_hits(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    first, second = (EJ.geocode_backfill_job(spark, small_dir, state).collect() for _ in range(2))
    # A located city is not asked for again, whatever its case.
    hits = {(r["country"], r["city"].lower()) for r in first if r["lat"] is not None}
    left = {(r["country"], r["city"]) for r in first if (r["country"], r["city"].lower()) not in hits}
    assert hits and {(r["country"], r["city"]) for r in second} == left

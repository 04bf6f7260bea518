import duckdb
import pytest

from cyclotab.plans import clean_jobs as J
from cyclotab.plans import clean_sql as S
from tests.oracle import assert_same


def _sentinel(s):
    if s is None:
        return None
    t = s.strip()
    return None if t.lower() in ("", "nan", "none", "unspecified", "n/a", "na") else t


def _strip_answer(a):
    return a.strip().strip('"').strip("'")


def brute_country_mapping(d):
    con = duckdb.connect()
    regs = [r[0] for r in con.execute(f"SELECT country FROM '{d}/registry_raw.parquet'").fetchall()]
    aliases = con.execute(f"SELECT alias, name_short, iso3 FROM '{d}/country_aliases.parquet'").fetchall()
    dec = con.execute(f"SELECT kind, raw, label, method, decided_at, decision_id FROM '{d}/decisions.parquet' "
                      "ORDER BY decided_at, decision_id").fetchall()
    ans = con.execute(f"SELECT kind, raw, answer, answered_at, answer_id FROM '{d}/resolver_answers.parquet' "
                      "ORDER BY answered_at, answer_id").fetchall()
    short, iso = {}, {}
    for a, s, i in aliases:
        k = a.strip().lower()
        short[k] = min(short.get(k, s), s)
        if i is not None:
            iso[k] = min(iso.get(k, i), i)
    names = {s for _, s, _ in aliases}
    stored = {}
    for kind, raw, label, method, _, _ in dec:
        if kind == "country_fix":
            stored[raw] = (label, method)
    answers = {}
    for kind, raw, a, _, _ in ans:
        if kind == "country":
            answers[raw] = a
    rows = {}
    for c in regs:
        c = _sentinel(c)
        if c is not None:
            rows[c] = rows.get(c, 0) + 1
    out = {}
    for raw, n in rows.items():
        pre = {"dubai": "United Arab Emirates", "northern ireland": "United Kingdom"}.get(raw.lower(), raw)
        if pre.strip().lower() in short:
            label, method = short[pre.strip().lower()], "alias"
        else:
            key = pre.strip()
            st = stored.get(key)
            a = _strip_answer(answers[key]) if key in answers else ""
            if st and st[0] and st[1] != "identity":
                label, method = st[0], "stored"
            elif a and a in names:
                label, method = a, "resolver"
            elif a and a.lower() in short:
                label, method = short[a.lower()], "resolver"
            else:
                label, method = key, "raw"
        out[raw] = (label, iso.get(label.strip().lower()), method, n)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_country_mapping_equals_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["raw"]: (r["label"], r["iso3"], r["method"], r["rows"]) for r in J.country_mapping_job(spark, d).collect()}
    assert got == brute_country_mapping(d)


SQL_CASES = [
    (J.canonicalize_countries_job, S.CANONICAL_COUNTRIES_SQL),
    (J.country_fallback_job, S.COUNTRY_FALLBACK_SQL),
    (J.country_mapping_job, S.COUNTRY_MAPPING_SQL),
    (J.country_iso3_job, S.COUNTRY_ISO3_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_country_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)

"""Reference SQL (DuckDB dialect) for the country jobs, used by the tests to
check the Spark jobs on the same tables."""

from cyclotab.plans.profile_sql import NULLED_REGISTRY_SQL, WS_RE2


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _strip_answer(col: str) -> str:
    s = _trim(col)
    s = f"regexp_replace({s}, '^\"+|\"+$', '', 'g')"
    return f"regexp_replace({s}, '^''+|''+$', '', 'g')"


# Country steps as common table expressions over the prepared registry R0.
COUNTRY_CTE = f"""
WITH R0 AS ({NULLED_REGISTRY_SQL}),
A AS (SELECT lower({_trim('alias')}) AS k, min(name_short) AS name_short, min(iso3) AS iso3
      FROM country_aliases GROUP BY 1),
D AS (SELECT country AS raw, count(*) AS rows FROM R0 WHERE country IS NOT NULL GROUP BY country),
P AS (SELECT raw, rows,
             CASE lower({_trim('raw')}) WHEN 'dubai' THEN 'United Arab Emirates'
                  WHEN 'northern ireland' THEN 'United Kingdom' ELSE {_trim('raw')} END AS premapped FROM D),
CC AS (SELECT P.raw, P.rows, P.premapped, A.name_short FROM P LEFT JOIN A ON lower({_trim('P.premapped')}) = A.k),
SD AS (SELECT raw, label, method FROM (
         SELECT raw, label, method, row_number() OVER (PARTITION BY raw ORDER BY decided_at DESC, decision_id DESC) AS r
         FROM decisions WHERE kind = 'country_fix') WHERE r = 1
       AND label IS NOT NULL AND label <> '' AND method <> 'identity'),
SA AS (SELECT raw, {_strip_answer('answer')} AS a FROM (
         SELECT raw, answer, row_number() OVER (PARTITION BY raw ORDER BY answered_at DESC, answer_id DESC) AS r
         FROM resolver_answers WHERE kind = 'country') WHERE r = 1),
NS AS (SELECT DISTINCT name_short FROM country_aliases),
FB AS (SELECT CC.raw, {_trim('CC.premapped')} AS n FROM CC WHERE CC.name_short IS NULL),
FB2 AS (SELECT FB.raw, FB.n, SD.label AS stored_label,
               CASE WHEN SA.a <> '' AND NS.name_short IS NOT NULL THEN SA.a
                    WHEN SA.a <> '' THEN A2.name_short END AS resolver_label
        FROM FB LEFT JOIN SD ON SD.raw = FB.n LEFT JOIN SA ON SA.raw = FB.n
        LEFT JOIN NS ON NS.name_short = SA.a LEFT JOIN A A2 ON A2.k = lower({_trim('SA.a')})),
F AS (SELECT raw, coalesce(stored_label, resolver_label, n) AS label,
             CASE WHEN stored_label IS NOT NULL THEN 'stored' WHEN resolver_label IS NOT NULL THEN 'resolver'
                  ELSE 'raw' END AS method FROM FB2),
M AS (SELECT CC.raw, coalesce(CC.name_short, F.label) AS label,
             CASE WHEN CC.name_short IS NOT NULL THEN 'alias' ELSE F.method END AS method, CC.rows
      FROM CC LEFT JOIN F ON F.raw = CC.raw),
MI AS (SELECT M.raw, M.label, A3.iso3, M.method, M.rows FROM M LEFT JOIN A A3 ON A3.k = lower({_trim('M.label')}))
"""

CANONICAL_COUNTRIES_SQL = COUNTRY_CTE + "SELECT raw, premapped, name_short FROM CC"

COUNTRY_FALLBACK_SQL = COUNTRY_CTE + "SELECT raw, label, method FROM F"

COUNTRY_MAPPING_SQL = COUNTRY_CTE + "SELECT raw, label, iso3, method, rows FROM MI"

COUNTRY_ISO3_SQL = COUNTRY_CTE + """
SELECT R0.row_id, MI.label AS country, MI.iso3 AS country_iso3
FROM R0 LEFT JOIN MI ON MI.raw = R0.country"""

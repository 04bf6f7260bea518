"""Reference SQL (DuckDB dialect) for enrichment jobs that read stored
tables directly, used by the tests to check the Spark jobs."""

from cyclotab.plans.profile_sql import WS_RE2


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _norm(col: str) -> str:
    return f"lower({_trim(f'coalesce({col}, {chr(39)}{chr(39)})')})"


GEOCODE_CACHE_LATEST_SQL = f"""
WITH G AS (SELECT seq, lat, lon, display_name, {_norm('city')} AS city,
                  {_norm('country_iso3')} AS k1, {_norm('country')} AS k2,
                  (lat IS NOT NULL AND lon IS NOT NULL) AS has FROM geocodes),
K AS (SELECT 'iso3' AS key_kind, k1 AS key, city, seq, lat, lon, display_name, has FROM G WHERE k1 <> ''
      UNION ALL SELECT 'country', k2, city, seq, lat, lon, display_name, has FROM G WHERE k2 <> ''),
W AS (SELECT *, row_number() OVER (PARTITION BY key_kind, key, city ORDER BY has DESC, seq) AS r,
             count(*) FILTER (WHERE NOT has) OVER (PARTITION BY key_kind, key, city) AS misses,
             bool_or(has) OVER (PARTITION BY key_kind, key, city) AS any_hit FROM K)
SELECT key_kind, key, city,
       CASE WHEN any_hit THEN seq END AS seq, CASE WHEN any_hit THEN lat END AS lat,
       CASE WHEN any_hit THEN lon END AS lon, CASE WHEN any_hit THEN display_name END AS display_name,
       misses
FROM W WHERE r = 1"""

TRUNCATED_BLURBS_SQL = f"""
WITH T AS (SELECT blurb_id, {_trim('blurb')} AS t FROM blurbs)
SELECT blurb_id,
       CASE WHEN length(t) > 1800 THEN
            (CASE WHEN contains(left(t, 1800), ' ') THEN regexp_replace(left(t, 1800), ' [^ ]*$', '')
                  ELSE left(t, 1800) END) || '…'
            ELSE t END AS text
FROM T"""

PAGE_TEXT_SQL = f"""
SELECT fetch_id, url,
  left({_trim(f"regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(html, "
              f"'(?is)<script.*?>.*?</script>|<style.*?>.*?</style>', ' ', 'g'), "
              f"'(?is)<br{WS_RE2}*/?>', chr(10), 'g'), '(?is)</p{WS_RE2}*>', chr(10), 'g'), "
              f"'(?is)<.*?>', ' ', 'g'), '{WS_RE2}+', ' ', 'g')")}, 6000) AS text
FROM fetched_pages WHERE html IS NOT NULL"""

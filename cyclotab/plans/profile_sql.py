"""Reference SQL (DuckDB dialect) for the registry profile jobs, used by the
tests to check the Spark jobs on the same tables. Each constant computes what
the job of the same name returns, over a view per stored table."""

# Unicode white space in RE2 syntax (the characters for which str.isspace() holds).
WS_RE2 = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _nulled(col: str) -> str:
    t = _trim(col)
    return (f"CASE WHEN lower({t}) IN ('', 'nan', 'none', 'unspecified', 'n/a', 'na') "
            f"THEN NULL ELSE {t} END")


_COLS = ("country", "city", "facility", "manufacturer", "model", "energy_text")

TRIMMED_REGISTRY_SQL = "SELECT row_id, " + ", ".join(
    f"{_trim(c)} AS {c}" for c in _COLS) + " FROM registry_raw"

NULLED_REGISTRY_SQL = "SELECT row_id, " + ", ".join(
    f"{_nulled(c)} AS {c}" for c in _COLS) + " FROM registry_raw"

# The prepared registry R with energy_num, as a common table expression.
REGISTRY_CTE = (
    "WITH R0 AS (" + NULLED_REGISTRY_SQL + "), "
    "R AS (SELECT *, list_max(list_transform(regexp_extract_all(energy_text, "
    "'[0-9]+(?:\\.[0-9]+)?'), lambda x: CAST(x AS DOUBLE))) AS energy_num FROM R0), "
    "K AS (SELECT *, lower(country) AS country_key FROM R WHERE country IS NOT NULL)"
)

ENERGY_NUMBERS_SQL = REGISTRY_CTE + " SELECT row_id, energy_text, energy_num FROM R"

TOP_COUNTRIES_SQL = REGISTRY_CTE + """
SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank
FROM (SELECT country, count(*) AS n FROM R WHERE country IS NOT NULL GROUP BY country)
ORDER BY n DESC, country LIMIT 25"""

TOP_MANUFACTURERS_SQL = REGISTRY_CTE + """
SELECT manufacturer, n, CAST(row_number() OVER (ORDER BY n DESC, manufacturer) AS INTEGER) AS rank
FROM (SELECT manufacturer, count(*) AS n FROM R WHERE manufacturer IS NOT NULL GROUP BY manufacturer)
ORDER BY n DESC, manufacturer LIMIT 15"""

ENERGY_BY_COUNTRY_SQL = REGISTRY_CTE + """
SELECT country, "count", "min", median, "max",
       CAST(row_number() OVER (ORDER BY "count" DESC, country) AS INTEGER) AS rank
FROM (SELECT country, count(energy_num) AS "count", min(energy_num) AS "min",
             median(energy_num) AS median, max(energy_num) AS "max"
      FROM R WHERE country IS NOT NULL GROUP BY country)
ORDER BY "count" DESC, country LIMIT 25"""

COUNTRY_TOTALS_SQL = REGISTRY_CTE + """
SELECT country_key, count(*) AS total_rows, count(DISTINCT city) AS all_cities_count,
       count(DISTINCT facility) AS all_facilities_count
FROM K GROUP BY country_key"""

COUNTRY_ENERGY_STATS_SQL = REGISTRY_CTE + """
SELECT country_key, count(energy_num) AS count_numeric, min(energy_num) AS "min",
       median(energy_num) AS median, max(energy_num) AS "max"
FROM K GROUP BY country_key"""

COUNTRY_BREAKDOWNS_SQL = REGISTRY_CTE + """
SELECT country_key, dimension, label, count(*) AS n FROM (
  SELECT country_key, 'city' AS dimension, city AS label FROM K UNION ALL
  SELECT country_key, 'facility', facility FROM K UNION ALL
  SELECT country_key, 'manufacturer', manufacturer FROM K UNION ALL
  SELECT country_key, 'model', model FROM K)
WHERE label IS NOT NULL GROUP BY country_key, dimension, label"""

MANUFACTURER_MODEL_COUNTS_SQL = REGISTRY_CTE + """
SELECT country_key, manufacturer, model, count(*) AS n FROM K
WHERE manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY country_key, manufacturer, model"""

DATA_QUALITY_SQL = REGISTRY_CTE + """
SELECT "column", missing,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE missing * 100.0 / total_rows END AS pct, total_rows
FROM (
  SELECT 1 AS o, 'city' AS "column", count(*) FILTER (WHERE city IS NULL) AS missing, count(*) AS total_rows FROM R
  UNION ALL SELECT 2, 'facility', count(*) FILTER (WHERE facility IS NULL), count(*) FROM R
  UNION ALL SELECT 3, 'manufacturer', count(*) FILTER (WHERE manufacturer IS NULL), count(*) FROM R
  UNION ALL SELECT 4, 'model', count(*) FILTER (WHERE model IS NULL), count(*) FROM R
  UNION ALL SELECT 5, 'energy_text', count(*) FILTER (WHERE energy_text IS NULL), count(*) FROM R
  UNION ALL SELECT 6, 'energy_num', count(*) FILTER (WHERE energy_num IS NULL), count(*) FROM R)
ORDER BY o"""

TOP_N_PER_COUNTRY_SQL = REGISTRY_CTE + """,
B AS (
  SELECT country_key, dimension, label, CAST(NULL AS VARCHAR) AS label2, count(*) AS n FROM (
    SELECT country_key, 'city' AS dimension, city AS label FROM K UNION ALL
    SELECT country_key, 'facility', facility FROM K UNION ALL
    SELECT country_key, 'manufacturer', manufacturer FROM K UNION ALL
    SELECT country_key, 'model', model FROM K)
  WHERE label IS NOT NULL GROUP BY country_key, dimension, label
  UNION ALL
  SELECT country_key, 'pair', manufacturer, model, count(*) FROM K
  WHERE manufacturer IS NOT NULL AND model IS NOT NULL GROUP BY country_key, manufacturer, model)
SELECT country_key, dimension, rank, label, label2, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_key, dimension
                                    ORDER BY n DESC, label, label2) AS INTEGER) AS rank FROM B)
WHERE rank <= 15"""

TOP_FACILITY_SQL = REGISTRY_CTE + """
SELECT country_key, facility, n FROM (
  SELECT country_key, facility, n,
         row_number() OVER (PARTITION BY country_key ORDER BY n DESC, facility) AS r
  FROM (SELECT country_key, facility, count(*) AS n FROM K WHERE facility IS NOT NULL
        GROUP BY country_key, facility))
WHERE r = 1"""

FACILITY_EXAMPLES_SQL = REGISTRY_CTE + """,
T AS (""" + TOP_FACILITY_SQL.split(REGISTRY_CTE, 1)[1] + """)
SELECT country_key, pos, row_id, facility, city, manufacturer, model, energy_text, energy_num FROM (
  SELECT K.*, CAST(row_number() OVER (PARTITION BY K.country_key ORDER BY K.row_id) AS INTEGER) AS pos
  FROM K JOIN T ON K.country_key = T.country_key AND K.facility = T.facility)
WHERE pos <= 8"""

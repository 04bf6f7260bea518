"""Reference SQL (DuckDB dialect) for changes between registry snapshots."""

_SIX = "country, city, facility, manufacturer, model, energy_text"
_SITE = "country, city, facility, manufacturer"

REGISTRY_CHANGES_SQL = f"""
WITH taken AS (SELECT DISTINCT taken_at FROM registry_snapshots ORDER BY taken_at DESC LIMIT 2),
latest AS (SELECT max(taken_at) AS t FROM taken),
n AS (SELECT {_SIX} FROM registry_snapshots WHERE taken_at = (SELECT t FROM latest)),
o AS (SELECT {_SIX} FROM registry_snapshots
      WHERE taken_at = (SELECT min(taken_at) FROM taken) AND taken_at < (SELECT t FROM latest)),
gone AS (SELECT * FROM o EXCEPT ALL SELECT * FROM n),
come AS (SELECT * FROM n EXCEPT ALL SELECT * FROM o),
rows AS (SELECT 'old' AS side, * FROM gone UNION ALL SELECT 'new', * FROM come),
p1 AS (SELECT *, row_number() OVER (PARTITION BY side, {_SITE}, model ORDER BY energy_text NULLS FIRST) AS k FROM rows),
c1 AS (SELECT *, count(*) OVER (PARTITION BY {_SITE}, model, k) AS sides FROM p1),
p2 AS (SELECT side, {_SIX}, row_number() OVER (PARTITION BY side, {_SITE}
              ORDER BY model NULLS FIRST, energy_text NULLS FIRST) AS k FROM c1 WHERE sides = 1),
pairs AS (SELECT {_SITE}, model AS old_model, model AS new_model,
                 max(energy_text) FILTER (side = 'old') AS old_energy_text,
                 max(energy_text) FILTER (side = 'new') AS new_energy_text, 2 AS sides, 'old' AS side
          FROM c1 WHERE sides = 2 GROUP BY {_SITE}, model, k
          UNION ALL
          SELECT {_SITE}, max(model) FILTER (side = 'old'), max(model) FILTER (side = 'new'),
                 max(energy_text) FILTER (side = 'old'), max(energy_text) FILTER (side = 'new'), count(*), min(side)
          FROM p2 GROUP BY {_SITE}, k)
SELECT CASE WHEN sides = 2 THEN 'changed' WHEN side = 'old' THEN 'removed' ELSE 'added' END AS change,
       {_SITE}, old_model, new_model, old_energy_text, new_energy_text
FROM pairs
"""

REGISTRY_HISTORY_SQL = """
WITH times AS (
    SELECT taken_at, row_number() OVER (ORDER BY taken_at) AS turn, lead(taken_at) OVER (ORDER BY taken_at) AS next_at
    FROM (SELECT DISTINCT taken_at FROM registry_snapshots)
), counts AS (
    SELECT country, city, facility, manufacturer, model, energy_text, taken_at, count(*) AS machines
    FROM registry_snapshots GROUP BY ALL
), islands AS (
    SELECT *, turn - row_number() OVER (
        PARTITION BY country, city, facility, manufacturer, model, energy_text, machines ORDER BY turn) AS island
    FROM counts JOIN times USING (taken_at)
)
SELECT country, city, facility, manufacturer, model, energy_text, machines,
       min(taken_at) AS valid_from, arg_max_null(next_at, turn) AS valid_to
FROM islands GROUP BY country, city, facility, manufacturer, model, energy_text, machines, island
"""

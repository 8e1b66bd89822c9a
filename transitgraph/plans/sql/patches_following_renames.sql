WITH marked AS (
    SELECT
        number, designationofficial AS name,
        coalesce(valid_from, '-infinity') AS since, coalesce(valid_to, 'infinity') AS until,
        (lag(designationofficial) OVER station = name AND lag(valid_to) OVER station + 1 = since) IS NOT TRUE AS fresh
    FROM service_point_history
    WHERE number IS NOT NULL
    WINDOW station AS (PARTITION BY number ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT number, name, min(since) AS since, max(until) AS until
    FROM (SELECT *, count_if(fresh) OVER (PARTITION BY number ORDER BY since) AS stretch FROM marked)
    GROUP BY number, name, stretch
), spellings AS (
    FROM (SELECT name AS written, min(number) AS number FROM periods GROUP BY name HAVING count(DISTINCT number) = 1)
    JOIN periods USING (number)
), respelt AS (
    SELECT
        patch_kind, coalesce(a.name, name1) AS name1, coalesce(b.name, name2) AS name2,
        nullif(greatest(a.since, b.since), '-infinity') AS valid_from,
        nullif(least(a.until, b.until), 'infinity') AS valid_to
    FROM edge_patches LEFT JOIN spellings a ON a.written = name1 LEFT JOIN spellings b ON b.written = name2
)
FROM respelt WHERE (valid_to < valid_from) IS NOT TRUE

-- uses: stale_name_suggestions consecutive_legs all_rides undirected_links shortcut_links node_list
WITH names AS (
    SELECT number, designationofficial AS name FROM service_points
), readings(name, meant, edits) AS (
    SELECT name, station_name, distance FROM stale_name_suggestions WHERE source = 'patch'
    UNION SELECT name, name, 0 FROM names
), stale AS (
    SELECT DISTINCT *, if(patch_kind = 'loop', name1, name2) AS far_name
    FROM edge_patches
    WHERE patch_kind IN ('exclude', 'loop', 'remove', 'add')
        AND (name1 NOT IN (SELECT name FROM names) OR far_name NOT IN (SELECT name FROM names))
), observed AS (
    FROM undirected_links ANTI JOIN shortcut_links USING (bpuic1, bpuic2)
), edges AS (
    SELECT kind, a.name AS meant1, b.name AS meant2
    FROM (
        SELECT 'exclude' AS kind, bpuic1, bpuic2 FROM consecutive_legs
        UNION SELECT 'loop', bpuic1, bpuic2 FROM all_rides WHERE bpuic1 = bpuic2
        UNION SELECT 'remove', bpuic1, bpuic2 FROM observed
        UNION SELECT 'remove', bpuic2, bpuic1 FROM observed
    )
    JOIN names a ON a.number = bpuic1
    JOIN names b ON b.number = bpuic2
), served_readings AS (
    SELECT *, count(*) OVER (PARTITION BY name, edits) > 1 AS tied
    FROM readings
    WHERE meant IN (SELECT station_name FROM node_list GROUP BY ALL HAVING count(*) = 1)
    QUALIFY edits = min(edits) OVER (PARTITION BY name)
), options AS (
    SELECT stale.*, meant1, meant2, a.edits + b.edits AS edits, false AS tied
    FROM stale
    JOIN readings a ON a.name = name1
    JOIN readings b ON b.name = far_name
    JOIN edges ON kind = patch_kind AND meant1 = a.meant AND meant2 = b.meant
    UNION
    SELECT stale.*, a.meant, b.meant, a.edits + b.edits, a.tied OR b.tied
    FROM stale
    JOIN served_readings a ON a.name = name1
    JOIN served_readings b ON b.name = name2
    WHERE patch_kind = 'add' AND (a.tied OR b.tied OR a.meant <> b.meant)
), chosen AS (
    SELECT
        patch_kind, name1, name2, edits, min([meant1, meant2]) AS meant,
        bool_or(tied) OR count(DISTINCT if(patch_kind = 'remove', list_sort([meant1, meant2]), [meant1, meant2])) > 1
            AS ambiguous
    FROM (FROM options QUALIFY edits = min(edits) OVER (PARTITION BY patch_kind, name1, name2))
    GROUP BY patch_kind, name1, name2, edits
)
SELECT
    patch_kind, if(NOT ambiguous, meant[1], p.name1) AS name1, if(NOT ambiguous, meant[2], p.name2) AS name2,
    p.name1 AS written1, p.name2 AS written2,
    CASE
        WHEN far_name IS NULL THEN 'unchanged'
        WHEN ambiguous THEN 'ambiguous'
        WHEN NOT ambiguous THEN 'respelt'
        ELSE 'unmatched'
    END AS status,
    edits
FROM edge_patches p
LEFT JOIN stale USING (patch_kind, name1, name2)
LEFT JOIN chosen USING (patch_kind, name1, name2)

-- uses: node_list
WITH points AS (
    SELECT ord, linie, bpuic, CASE WHEN isfinite(km) THEN km END AS mark
    FROM line_points SEMI JOIN node_list USING (bpuic)
    WHERE linie IS NOT NULL
)
SELECT
    ord, linie, bpuic AS from_bpuic, lead(bpuic) OVER line AS to_bpuic,
    mark AS from_km, lead(mark) OVER line AS to_km, lead(mark) OVER line - mark AS km
FROM points
WINDOW line AS (PARTITION BY linie ORDER BY mark NULLS LAST, ord)
QUALIFY to_bpuic IS NOT NULL

-- uses: space_of_stations
WITH marks AS (
    SELECT linie, bpuic, min(km) AS mark FROM line_points WHERE isfinite(km) GROUP BY ALL HAVING min(km) = max(km)
), arcs(bpuic, other, straight) AS (
    SELECT bpuic1, bpuic2, distance_geodesic FROM space_of_stations
    UNION SELECT bpuic2, bpuic1, distance_geodesic FROM space_of_stations
), neighbours AS (
    SELECT own.*, {'mark': far.mark, 'bpuic': far.bpuic, 'straight': straight} AS side
    FROM marks own
    JOIN arcs ON arcs.bpuic = own.bpuic AND straight > 0
    JOIN marks far ON far.linie = own.linie AND far.bpuic = other
), stretches AS (
    SELECT *, (high.mark - low.mark) / (low.straight + high.straight) AS detour
    FROM (
        SELECT linie, bpuic, mark, min(side) AS low, max(side) AS high FROM neighbours GROUP BY ALL HAVING count(*) = 2
    )
), wrong AS (
    SELECT
        linie, bpuic, mark, printf('%.3f', low.mark + detour * low.straight)::DOUBLE AS proposed_mark,
        low.bpuic AS after_bpuic, high.bpuic AS before_bpuic, mark NOT BETWEEN low.mark AND high.mark AS displaced
    FROM stretches
    WHERE detour BETWEEN 0.9 AND 3 AND least((mark - low.mark) / low.straight, (high.mark - mark) / high.straight) < 0.9
)
FROM wrong w
WHERE NOT EXISTS (
    FROM wrong r
    WHERE r.linie = w.linie AND r.bpuic IN (w.after_bpuic, w.before_bpuic)
        AND (-abs(r.mark - r.proposed_mark), r.bpuic) < (-abs(w.mark - w.proposed_mark), w.bpuic)
)

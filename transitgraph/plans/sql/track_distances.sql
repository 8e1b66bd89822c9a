-- uses: line_segments name_order
SELECT
    least(a.place, b.place).id AS bpuic1, greatest(a.place, b.place).id AS bpuic2,
    min(km) AS km, max(km) AS max_km, count(DISTINCT linie) AS line_count
FROM line_segments
JOIN name_order a ON a.number = from_bpuic
JOIN name_order b ON b.number = to_bpuic
GROUP BY ALL

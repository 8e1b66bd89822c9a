-- uses: space_of_stations node_list
SELECT DISTINCT
    bpuic1, bpuic2, distance_exact / distance_geodesic AS detour_factor,
    distance_exact < distance_geodesic AS too_short,
    CASE WHEN isfinite(a.elevation) AND isfinite(b.elevation) AND distance_exact > 0
        THEN abs(a.elevation - b.elevation) / distance_exact END AS gradient
FROM space_of_stations
JOIN node_list a ON a.bpuic = bpuic1
JOIN node_list b ON b.bpuic = bpuic2
WHERE distance_geodesic > 0 AND isfinite(distance_exact)

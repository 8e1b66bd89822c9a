-- uses: track_links track_distances geodesics
SELECT
    bpuic1, bpuic2, printf('%.4f', g.km)::DOUBLE AS distance_geodesic,
    coalesce(o.distance_exact, printf('%.4f', t.km)::DOUBLE) AS distance_exact
FROM track_links
LEFT JOIN geodesics g USING (bpuic1, bpuic2)
LEFT JOIN track_distances t USING (bpuic1, bpuic2)
LEFT JOIN distance_overrides o USING (bpuic1, bpuic2)

-- uses: station_dimension space_of_stops
SELECT s.* REPLACE (coalesce(o.elevation, s.elevation) AS elevation)
FROM station_dimension s
LEFT JOIN elevation_overrides o ON o.station_name = s.station_name
WHERE bpuic IN (SELECT unnest([bpuic1, bpuic2]) FROM space_of_stops)

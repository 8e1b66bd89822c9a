-- uses: space_of_stops space_of_changes temporal_network
SELECT * FROM (
    SELECT
        number AS bpuic, designationofficial AS station_name,
        number IN (SELECT unnest([bpuic1, bpuic2]) FROM space_of_stops) AS in_stops,
        number IN (SELECT unnest([bpuic1, bpuic2]) FROM space_of_changes) AS in_changes,
        number IN (SELECT unnest([bpuic1, bpuic2]) FROM temporal_network) AS in_temporal
    FROM service_points
)
WHERE in_stops <> in_changes OR in_stops <> in_temporal

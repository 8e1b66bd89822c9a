-- uses: node_list name_order
WITH sole AS (
    SELECT station_name, min(place) AS place
    FROM node_list JOIN name_order ON number = bpuic
    GROUP BY station_name
    HAVING count(*) = 1
)
SELECT least(a.place, b.place).id AS bpuic1, greatest(a.place, b.place).id AS bpuic2, name1, name2
FROM edge_patches
JOIN sole a ON a.station_name = name1
JOIN sole b ON b.station_name = name2
WHERE patch_kind = 'add'

-- uses: space_of_stops name_order
SELECT
    least(a.place, b.place).id AS bpuic1, greatest(a.place, b.place).id AS bpuic2,
    least(a.place, b.place).name AS name1, greatest(a.place, b.place).name AS name2,
    count(*) AS directions
FROM space_of_stops e
JOIN name_order a ON a.number = e.bpuic1
JOIN name_order b ON b.number = e.bpuic2
GROUP BY ALL

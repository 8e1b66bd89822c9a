-- uses: link_serving_trips
SELECT bpuic1, bpuic2, count(*) AS witness_trips
FROM link_serving_trips
WHERE stops_between IS DISTINCT FROM 0
GROUP BY ALL

-- uses: all_rides
SELECT
    a.cantonname AS canton1, b.cantonname AS canton2, count(*) AS rides,
    count(DISTINCT (bpuic1, bpuic2)) AS station_pairs,
    min(duration) FILTER (duration > 0) AS fastest, avg(duration) FILTER (duration > 0) AS mean_duration
FROM all_rides
LEFT JOIN service_points a ON a.number = bpuic1
LEFT JOIN service_points b ON b.number = bpuic2
WHERE bpuic1 <> bpuic2
GROUP BY ALL

-- uses: usable_rides
SELECT
    service_day, bpuic1, bpuic2, count(*) AS rides, min(start) AS first_start, max(start) AS last_start,
    min(duration) AS fastest, median(duration) AS median_duration
FROM usable_rides
GROUP BY ALL

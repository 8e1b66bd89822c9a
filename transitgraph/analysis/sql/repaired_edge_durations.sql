-- uses: repair_trip_times excluded_pairs
WITH legs AS (
    SELECT
        bpuic AS bpuic1, lead(bpuic) OVER trip AS bpuic2, changed OR lead(changed) OVER trip AS repaired,
        lead(arrival_minute) OVER trip - departure_minute AS minutes
    FROM repair_trip_times
    WINDOW trip AS (PARTITION BY service_day, trip_id ORDER BY ord)
)
SELECT
    bpuic1, bpuic2, count(*) AS num_connections, count(minutes) AS timed_connections,
    count(*) FILTER (repaired) AS repaired_connections, avg(minutes) AS avg_duration
FROM legs ANTI JOIN excluded_pairs USING (bpuic1, bpuic2)
WHERE bpuic2 IS NOT NULL
GROUP BY ALL

-- uses: passenger_events
WITH legs AS (
    SELECT
        product, bpuic AS bpuic1, lead(bpuic) OVER trip AS bpuic2,
        date_diff('minute', departure, lead(arrival) OVER trip) AS minutes
    FROM passenger_events
    WHERE NOT cancelled AND trip_id IS NOT NULL
    WINDOW trip AS (PARTITION BY product, service_day, trip_id ORDER BY departure NULLS LAST, ord)
)
SELECT
    product, bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(minutes) = count(*) THEN printf('%.2f', sum(minutes) / count(*))::DOUBLE END AS avg_duration
FROM legs
WHERE bpuic1 IS NOT NULL AND bpuic2 IS NOT NULL
GROUP BY product, bpuic1, bpuic2

-- uses: passenger_events consecutive_legs
WITH legs AS (
    SELECT service_day, bpuic AS bpuic1, lead(bpuic) OVER trip AS bpuic2, true AS planned
    FROM passenger_events
    WHERE product = 'Zug' AND trip_id IS NOT NULL
    WINDOW trip AS (PARTITION BY service_day, trip_id ORDER BY departure NULLS LAST, ord)
    UNION ALL
    SELECT service_day, bpuic1, bpuic2, false FROM consecutive_legs
)
SELECT service_day, bpuic1, bpuic2, count(*) FILTER (planned) AS planned_legs, count(*) FILTER (NOT planned) AS run_legs
FROM legs
WHERE bpuic1 IS NOT NULL AND bpuic2 IS NOT NULL
GROUP BY ALL
HAVING planned_legs <> run_legs

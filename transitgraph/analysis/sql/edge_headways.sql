-- uses: consecutive_legs
WITH distinct_departures AS (
    SELECT DISTINCT service_day, bpuic1, bpuic2, departure
    FROM consecutive_legs
    WHERE bpuic1 <> bpuic2 AND departure IS NOT NULL
), gaps AS (
    SELECT *, date_diff('minute', lag(departure) OVER edge, departure) AS gap
    FROM distinct_departures
    WINDOW edge AS (PARTITION BY service_day, bpuic1, bpuic2 ORDER BY departure)
)
SELECT
    service_day, bpuic1, bpuic2, count(*) AS departures, min(gap) AS min_gap, max(gap) AS max_gap,
    avg(gap) AS mean_gap, sum(gap * gap) / (2 * sum(gap)) AS mean_wait
FROM gaps
GROUP BY ALL
HAVING count(*) > 1

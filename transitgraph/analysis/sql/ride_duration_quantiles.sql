-- uses: usable_rides
SELECT
    bpuic1 AS bpuic, rides,
    min(duration) FILTER (100 * place >= 50 * rides) AS p50,
    min(duration) FILTER (100 * place >= 90 * rides) AS p90,
    min(duration) FILTER (100 * place >= 99 * rides) AS p99
FROM (
    SELECT
        *, row_number() OVER (PARTITION BY bpuic1 ORDER BY duration) AS place,
        count(*) OVER (PARTITION BY bpuic1) AS rides
    FROM usable_rides
)
GROUP BY bpuic1, rides

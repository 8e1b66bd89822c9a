-- uses: backfill_daily_networks
WITH edges AS (
    SELECT * FROM backfill_daily_networks WHERE graph = 'stops'
), days AS (
    SELECT service_day, lead(service_day) OVER (ORDER BY service_day) AS next_day
    FROM (SELECT DISTINCT service_day FROM edges)
), carried AS (
    SELECT next_day AS service_day, bpuic1, bpuic2, num_connections FROM edges JOIN days USING (service_day)
)
SELECT
    service_day, bpuic1, bpuic2,
    coalesce(carried.num_connections, 0) AS connections_before, coalesce(edges.num_connections, 0) AS connections_now,
    CASE
        WHEN connections_before = 0 THEN 'new'
        WHEN connections_now = 0 THEN 'gone'
        WHEN connections_now > connections_before THEN 'more'
        ELSE 'fewer'
    END AS change_kind
FROM edges
FULL JOIN carried USING (service_day, bpuic1, bpuic2)
WHERE service_day > (SELECT min(service_day) FROM days) AND connections_before <> connections_now

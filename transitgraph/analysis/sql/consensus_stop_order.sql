-- uses: distinct_calls
WITH RECURSIVE visits AS (
    SELECT *, row_number() OVER (PARTITION BY service_day, trip_id, bpuic ORDER BY ord) AS visit FROM distinct_calls
), calls AS (
    SELECT *, min(ord) OVER (PARTITION BY trip_id, bpuic, visit) AS stop FROM visits
), wins AS (
    SELECT a.stop AS winner, b.stop
    FROM calls a JOIN calls b USING (service_day, trip_id)
    GROUP BY a.stop, b.stop
    HAVING sum(sign(b.feed_no - a.feed_no) + sign(b.time_no - a.time_no)) > 0
), stops AS (
    SELECT * REPLACE (coalesce(winners, []) AS winners)
    FROM (SELECT trip_id, bpuic, visit, stop, count(*) AS trips FROM calls GROUP BY ALL)
    LEFT JOIN (SELECT stop, list(winner) AS winners FROM wins GROUP BY stop) USING (stop)
), numbering(trip_id, numbered, forced) AS (
    SELECT DISTINCT trip_id, []::BIGINT[], false FROM stops
    UNION ALL
    SELECT trip_id, list_append(numbered, min((waiting, stop))[2]), min(waiting) > 0
    FROM (
        SELECT trip_id, numbered, stop, len(winners) - len(list_intersect(winners, numbered)) AS waiting
        FROM numbering JOIN stops USING (trip_id)
        WHERE NOT list_contains(numbered, stop)
    )
    GROUP BY trip_id, numbered
)
SELECT stops.trip_id, bpuic, visit, len(numbered) AS stop_no, trips, forced
FROM numbering JOIN stops ON stop = numbered[-1]

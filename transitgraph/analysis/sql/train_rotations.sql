-- uses: distinct_calls trip_continuations
WITH RECURSIVE trips AS (
    FROM trip_continuations
    JOIN (SELECT service_day, trip_id, list(bpuic ORDER BY time_no) AS stops FROM distinct_calls GROUP BY ALL)
        USING (service_day, trip_id)
), walk(service_day, trip_id, first_trip_id, trip_no, waited_minutes, turns_back) AS (
    SELECT service_day, trip_id, trip_id, 1::BIGINT, 0::BIGINT, NULL::BOOLEAN
    FROM trips b ANTI JOIN trips a ON a.service_day = b.service_day AND a.next_trip_id = b.trip_id
    UNION ALL
    SELECT
        b.service_day, b.trip_id, first_trip_id, trip_no + 1, waited_minutes + a.wait_minutes, a.stops[-2] = b.stops[2]
    FROM walk
    JOIN trips a ON a.service_day = walk.service_day AND a.trip_id = walk.trip_id
    JOIN trips b ON b.service_day = a.service_day AND b.trip_id = a.next_trip_id
)
FROM walk

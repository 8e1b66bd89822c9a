-- uses: trip_calls
WITH trips AS (
    SELECT
        service_day, trip_id, count(*) AS stops,
        string_agg(coalesce(bpuic::VARCHAR, '?'), '>' ORDER BY ord) AS pattern
    FROM trip_calls
    GROUP BY service_day, trip_id
)
SELECT pattern, stops, count(*) OVER (PARTITION BY pattern) AS trips, service_day, trip_id
FROM trips
QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY trip_id DESC, service_day DESC) = 1

-- uses: clean_stop_events
SELECT
    *,
    row_number() OVER (PARTITION BY service_day, trip_id ORDER BY ord) AS feed_no,
    row_number() OVER (PARTITION BY service_day, trip_id ORDER BY departure NULLS LAST, ord) AS time_no
FROM (
    FROM clean_stop_events
    WHERE trip_id IS NOT NULL AND bpuic IS NOT NULL
    QUALIFY ord = min(ord) OVER (PARTITION BY service_day, trip_id, bpuic, arrival, departure)
)

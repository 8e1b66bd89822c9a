-- uses: all_rides clean_stop_events
SELECT
    ord1, ord2, trip_id, bpuic1, bpuic2,
    start + 1440 * (service_day - (SELECT min(service_day) FROM clean_stop_events)) AS start, duration
FROM all_rides

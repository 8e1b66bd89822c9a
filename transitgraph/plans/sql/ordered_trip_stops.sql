-- uses: trip_calls
SELECT
    ord, service_day, trip_id, time_no AS stop_no, calls AS trip_calls, bpuic, arrival, departure,
    date_diff('minute', arrival, departure) AS dwell_minutes
FROM trip_calls
WHERE calls > 1

-- uses: trip_calls
SELECT
    a.ord AS ord1, b.ord AS ord2, a.service_day, a.trip_id, a.bpuic AS bpuic1, b.bpuic AS bpuic2,
    a.departure, b.arrival, date_diff('minute', a.departure, b.arrival) AS minutes
FROM trip_calls a
JOIN trip_calls b ON b.service_day = a.service_day AND b.trip_id = a.trip_id AND b.time_no = a.time_no + 1
WHERE a.bpuic IS NOT NULL AND b.bpuic IS NOT NULL

-- uses: trip_calls
SELECT
    service_day, trip_id, calls, count(DISTINCT bpuic) AS stations,
    min(bpuic) FILTER (time_no = 1) AS origin, min(bpuic) FILTER (time_no = calls) AS destination,
    min(departure) AS first_departure, max(arrival) AS last_arrival
FROM trip_calls
GROUP BY service_day, trip_id, calls

-- uses: trip_calls
SELECT
    a.ord, a.bpuic, a.service_day, date_diff('minute', a.arrival, d.departure) AS wait,
    date_diff('second', a.arrival_forecast, d.departure_forecast) AS forecast_wait
FROM trip_calls a
JOIN trip_calls d
    ON d.bpuic = a.bpuic AND d.departure BETWEEN a.arrival + INTERVAL 2 MINUTE AND a.arrival + INTERVAL 30 MINUTE
WHERE d.service_day <> a.service_day OR d.trip_id <> a.trip_id

-- uses: all_rides
SELECT
    service_day, bpuic1, bpuic2,
    date_diff('second', service_day::TIMESTAMP, departure_forecast) AS start_seconds,
    date_diff('second', departure_forecast, arrival_forecast) AS duration_seconds,
    duration_seconds - 60 * duration AS extra_seconds
FROM all_rides
WHERE departure_forecast IS NOT NULL AND arrival_forecast IS NOT NULL

-- uses: passenger_events
SELECT
    ord, service_day, trip_id, line_text, bpuic, coalesce(stop_name, designationofficial) AS stop_name,
    designationofficial AS station_name, arrival, departure, arrival_forecast, departure_forecast
FROM passenger_events
LEFT JOIN service_points ON number = bpuic
WHERE product = 'Zug' AND NOT cancelled

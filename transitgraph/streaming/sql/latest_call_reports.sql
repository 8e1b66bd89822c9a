-- uses: parse_stop_events
SELECT
    ord, service_day, trip_id, bpuic, arrival, departure, cancelled, arrival_forecast, departure_forecast,
    count(*) OVER same_call AS reports
FROM parse_stop_events
WHERE coalesce(defect, 'forecast') = 'forecast' AND trip_id IS NOT NULL AND bpuic IS NOT NULL
WINDOW same_call AS (PARTITION BY service_day, trip_id, bpuic, arrival, departure)
QUALIFY ord = max(ord) OVER same_call

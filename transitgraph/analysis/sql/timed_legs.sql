-- uses: consecutive_legs clean_stop_events
SELECT
    l.ord1, l.service_day, bpuic1, bpuic2,
    date_diff('second', a.departure, a.departure_forecast) AS departure_delay,
    date_diff('second', b.arrival, b.arrival_forecast) AS arrival_delay
FROM consecutive_legs l
JOIN clean_stop_events a ON a.ord = l.ord1
JOIN clean_stop_events b ON b.ord = l.ord2
WHERE bpuic1 <> bpuic2 AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL

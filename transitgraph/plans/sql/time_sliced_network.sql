-- uses: consecutive_legs space_of_stops
SELECT
    CASE WHEN isodow(service_day) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
    hour(departure) AS departure_hour, bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(minutes) = count(*) THEN printf('%.2f', sum(minutes) / count(*))::DOUBLE END AS avg_duration
FROM consecutive_legs
SEMI JOIN space_of_stops USING (bpuic1, bpuic2)
WHERE departure IS NOT NULL
GROUP BY day_type, departure_hour, bpuic1, bpuic2

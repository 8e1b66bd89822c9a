-- uses: clean_stop_events node_list
WITH typed AS (
    SELECT *, CASE WHEN isodow(service_day) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type FROM clean_stop_events
)
SELECT
    bpuic, day_type, calls, calls / day_count AS calls_per_day,
    CASE day_type WHEN 'weekend' THEN avg_daily_traffic_weekends ELSE avg_daily_traffic_weekdays END AS passengers,
    passengers / calls_per_day AS passengers_per_call
FROM (SELECT bpuic, day_type, count(*) AS calls FROM typed GROUP BY ALL)
JOIN (SELECT day_type, count(DISTINCT service_day) AS day_count FROM typed GROUP BY ALL) USING (day_type)
JOIN node_list USING (bpuic)

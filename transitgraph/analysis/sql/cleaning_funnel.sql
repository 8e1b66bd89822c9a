-- uses: parse_stop_events trip_calls
SELECT
    file_date,
    CASE
        WHEN defect IN ('day', 'schedule') THEN 'malformed'
        WHEN product <> 'Zug' THEN 'not_train'
        WHEN cancelled IS NOT false THEN 'cancelled'
        WHEN e.line_text = 'ATZ' THEN 'car_train'
        WHEN e.trip_id IS NULL THEN 'no_trip'
        WHEN calls = 1 THEN 'single_call'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count,
    count(*) FILTER (e.service_day < file_date) AS late_rows
FROM parse_stop_events e
JOIN stop_events USING (ord)
LEFT JOIN trip_calls USING (ord)
GROUP BY ALL

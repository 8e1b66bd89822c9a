-- uses: clean_stop_events
SELECT
    bpuic, time_bucket(INTERVAL 30 MINUTE, departure) - shift AS window_start, count(*) AS departures,
    count(*) FILTER (delay >= 180) AS delayed, max(delay) AS max_delay
FROM (
    SELECT
        *, date_diff('second', departure, departure_forecast) AS delay,
        unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS shift
    FROM clean_stop_events
    WHERE bpuic IS NOT NULL AND departure IS NOT NULL
)
GROUP BY ALL

-- uses: clean_stop_events
SELECT
    bpuic, stop_name, station_name, count(*) AS calls,
    lower(nfc_normalize(trim(stop_name, ' '))) = lower(nfc_normalize(trim(station_name, ' '))) AS cosmetic
FROM clean_stop_events
WHERE stop_name <> station_name
GROUP BY ALL

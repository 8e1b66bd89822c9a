WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(betriebstag, '\d\d?\.\d\d?\.\d{4}')
            THEN try_strptime(betriebstag, '%d.%m.%Y')::DATE END AS service_day,
        CASE WHEN regexp_full_match(ankunftszeit, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime(ankunftszeit, '%d.%m.%Y %H:%M') END AS arrival,
        CASE WHEN regexp_full_match(abfahrtszeit, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime(abfahrtszeit, '%d.%m.%Y %H:%M') END AS departure,
        CASE WHEN regexp_full_match(an_prognose, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):\d\d:[0-5]\d')
            THEN try_strptime(an_prognose, '%d.%m.%Y %H:%M:%S') END AS arrival_forecast,
        CASE WHEN regexp_full_match(ab_prognose, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):\d\d:[0-5]\d')
            THEN try_strptime(ab_prognose, '%d.%m.%Y %H:%M:%S') END AS departure_forecast
    FROM stop_events
)
SELECT
    ord, service_day, nullif(fahrt_bezeichner, '') AS trip_id, nullif(produkt_id, '') AS product,
    nullif(linien_text, '') AS line_text, faellt_aus_tf AS cancelled, bpuic,
    nullif(haltestellen_name, '') AS stop_name, arrival, departure, arrival_forecast, departure_forecast,
    CASE
        WHEN service_day IS NULL THEN 'day'
        WHEN ankunftszeit <> '' AND arrival IS NULL OR abfahrtszeit <> '' AND departure IS NULL THEN 'schedule'
        WHEN an_prognose <> '' AND arrival_forecast IS NULL THEN 'forecast'
        WHEN ab_prognose <> '' AND departure_forecast IS NULL THEN 'forecast'
    END AS defect
FROM typed

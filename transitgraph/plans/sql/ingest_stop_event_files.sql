WITH lines AS (
    SELECT *, ord = min(ord) OVER (PARTITION BY source_file) AS is_header FROM feed_lines
), split AS (
    SELECT
        *,
        CASE WHEN is_header AND starts_with(raw_line, chr(65279)) THEN raw_line[2:] ELSE raw_line END || ';' AS closed,
        CASE WHEN regexp_full_match(closed, '(("([^"]|"")*"|[^";]*);)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^";]*);', 1)
        ] END AS fields
    FROM lines
), shaped AS (
    SELECT
        l.ord, l.source_file, h.fields AS names, coalesce(len(l.fields) = len(h.fields), false) AS well_formed,
        CASE WHEN well_formed THEN [nullif(nullif(field, ''), 'NA') FOR field IN l.fields] END AS cells
    FROM split l JOIN split h ON h.source_file = l.source_file AND h.is_header
    WHERE NOT l.is_header AND l.raw_line <> ''
), picked AS (
    SELECT
        ord, source_file, well_formed,
        cells[list_position(names, 'BETRIEBSTAG')] AS betriebstag,
        cells[list_position(names, 'FAHRT_BEZEICHNER')] AS fahrt_bezeichner,
        cells[list_position(names, 'PRODUKT_ID')] AS produkt_id,
        cells[list_position(names, 'LINIEN_TEXT')] AS linien_text,
        cells[list_position(names, 'FAELLT_AUS_TF')] AS faellt_aus_tf,
        cells[list_position(names, 'BPUIC')] AS station,
        cells[list_position(names, 'HALTESTELLEN_NAME')] AS haltestellen_name,
        cells[list_position(names, 'ANKUNFTSZEIT')] AS ankunftszeit,
        cells[list_position(names, 'AN_PROGNOSE')] AS an_prognose,
        cells[list_position(names, 'ABFAHRTSZEIT')] AS abfahrtszeit,
        cells[list_position(names, 'AB_PROGNOSE')] AS ab_prognose
    FROM shaped
), typed AS (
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
    FROM picked
)
SELECT
    ord, source_file, service_day, fahrt_bezeichner AS trip_id, produkt_id AS product, linien_text AS line_text,
    CASE lower(faellt_aus_tf) WHEN 'true' THEN true WHEN 'false' THEN false END AS cancelled,
    CASE WHEN regexp_full_match(station, '\d{1,18}') THEN station::BIGINT END AS bpuic,
    haltestellen_name AS stop_name, arrival, departure, arrival_forecast, departure_forecast,
    CASE
        WHEN NOT well_formed THEN 'shape'
        WHEN station IS NOT NULL AND bpuic IS NULL OR faellt_aus_tf IS NOT NULL AND cancelled IS NULL THEN 'value'
        WHEN service_day IS NULL THEN 'day'
        WHEN ankunftszeit <> '' AND arrival IS NULL OR abfahrtszeit <> '' AND departure IS NULL THEN 'schedule'
        WHEN an_prognose <> '' AND arrival_forecast IS NULL THEN 'forecast'
        WHEN ab_prognose <> '' AND departure_forecast IS NULL THEN 'forecast'
    END AS defect
FROM typed

WITH used(source, name) AS (
    SELECT 'patch', unnest([name1, name2]) FROM edge_patches
    UNION SELECT 'elevation', station_name FROM elevation_overrides
    UNION SELECT 'feed', haltestellen_name FROM stop_events
), stale AS (
    SELECT *, lower(nfc_normalize(trim(name, ' '))) AS sent
    FROM used ANTI JOIN service_points ON name = designationofficial
), registered AS (
    SELECT number AS bpuic, designationofficial AS station_name, lower(nfc_normalize(trim(station_name, ' '))) AS meant
    FROM service_points
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair is spelled in an alphabet of single bytes.
    SELECT
        *,
        array_to_string(list_sort(list_distinct(string_split(sent || meant, ''))), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, length(letters) + 1)], '') AS bytes
    FROM stale, registered
    WHERE sent <> '' AND meant <> '' AND (abs(length(sent) - length(meant)) <= 2 OR starts_with(sent, meant || ' '))
)
SELECT
    source, name, bpuic, station_name,
    levenshtein(translate(sent, letters, bytes), translate(meant, letters, bytes)) AS distance
FROM pairs
WHERE distance <= 2 OR starts_with(sent, meant || ' ')

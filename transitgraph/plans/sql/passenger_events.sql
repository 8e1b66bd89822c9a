-- uses: parse_stop_events
SELECT e.* REPLACE (
    coalesce(e.product, 'Zug') AS product,
    coalesce(a.bpuic, e.bpuic) AS bpuic,
    coalesce(a.station_name, e.stop_name) AS stop_name
)
FROM parse_stop_events e
LEFT JOIN station_aliases a ON a.alias_name = e.stop_name
WHERE coalesce(defect, 'forecast') = 'forecast' AND line_text IS DISTINCT FROM 'ATZ'

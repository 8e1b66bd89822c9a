-- uses: undirected_links trip_calls
SELECT bpuic1, bpuic2, a.service_day, a.trip_id, min(nullif(abs(a.feed_no - b.feed_no), 0)) - 1 AS stops_between
FROM trip_calls a
JOIN trip_calls b ON b.service_day = a.service_day AND b.trip_id = a.trip_id
JOIN undirected_links ON bpuic1 = a.bpuic AND bpuic2 = b.bpuic
GROUP BY ALL

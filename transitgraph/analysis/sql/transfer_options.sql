-- uses: trip_calls all_transfers
SELECT ord, c.bpuic, arrival, count(wait) AS transfers, min(wait) AS shortest_wait
FROM trip_calls c
LEFT JOIN all_transfers USING (ord)
WHERE c.bpuic IS NOT NULL AND arrival IS NOT NULL
GROUP BY ALL

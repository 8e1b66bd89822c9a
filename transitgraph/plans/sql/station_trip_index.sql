-- uses: trip_calls stop_patterns
SELECT bpuic, row_number() OVER (PARTITION BY bpuic ORDER BY ord) AS entry_no, service_day, trip_id, feed_no AS stop_no
FROM trip_calls
SEMI JOIN stop_patterns USING (service_day, trip_id)
WHERE bpuic IS NOT NULL

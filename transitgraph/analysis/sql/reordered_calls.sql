-- uses: distinct_calls consensus_stop_order
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY service_day, trip_id, bpuic ORDER BY ord) AS visit FROM distinct_calls
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY service_day, trip_id ORDER BY stop_no) AS agreed_no
    FROM visits JOIN consensus_stop_order USING (trip_id, bpuic, visit)
)
SELECT a.ord, a.service_day, a.trip_id, a.bpuic, a.feed_no, a.agreed_no, b.ord AS new_ord
FROM numbered a
JOIN distinct_calls b ON b.service_day = a.service_day AND b.trip_id = a.trip_id AND b.feed_no = a.agreed_no
WHERE a.ord <> b.ord

-- uses: trip_calls
SELECT service_day, trip_id, calls, count(*) AS misplaced_calls, min(feed_no) AS first_conflict
FROM trip_calls
WHERE feed_no <> time_no
GROUP BY ALL

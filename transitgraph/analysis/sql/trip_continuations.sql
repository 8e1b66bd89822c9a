-- uses: distinct_calls
WITH RECURSIVE trips AS (
    SELECT
        service_day, trip_id,
        arg_min({'place': (service_day, bpuic, line_text)::VARCHAR, 'time': departure}, time_no) AS head,
        arg_max({'place': (service_day, bpuic, line_text)::VARCHAR, 'time': arrival, 'bpuic': bpuic}, time_no) AS tail
    FROM distinct_calls
    GROUP BY ALL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY head.place ORDER BY head.time, trip_id) AS leaves,
        row_number() OVER (PARTITION BY tail.place ORDER BY tail.time, trip_id) AS arrives
    FROM trips
    WHERE head.time < tail.time
), choices AS (
    SELECT a.tail.place AS place, a.arrives, b.leaves, b.trip_id, date_diff('minute', a.tail.time, b.head.time) AS wait
    FROM numbered a LEFT JOIN numbered b
        ON a.tail.place = b.head.place AND b.head.time BETWEEN a.tail.time AND a.tail.time + INTERVAL 30 MINUTES
), turns(place, arrives, leaves, used) AS (
    SELECT DISTINCT place, 0::BIGINT, NULL::BIGINT, 0::BIGINT FROM choices
    UNION ALL
    SELECT c.place, c.arrives, min(c.leaves) FILTER (c.leaves > used) AS taken, coalesce(taken, used)
    FROM turns t JOIN choices c ON c.place = t.place AND c.arrives = t.arrives + 1
    GROUP BY c.place, c.arrives, used
)
SELECT
    n.service_day, n.trip_id, n.tail.bpuic AS bpuic, n.tail.time AS arrival, count(c.leaves) AS candidates,
    max(c.trip_id) FILTER (c.leaves = t.leaves) AS next_trip_id,
    max(c.wait) FILTER (c.leaves = t.leaves) AS wait_minutes
FROM numbered n
JOIN choices c ON c.place = n.tail.place AND c.arrives = n.arrives
JOIN turns t ON t.place = c.place AND t.arrives = c.arrives
GROUP BY ALL

-- uses: all_rides consecutive_legs listed_loops
SELECT
    bpuic1 AS bpuic, count(*) AS loop_rides, count(DISTINCT (service_day, trip_id)) AS trips,
    (SELECT count(*) FROM consecutive_legs l WHERE l.bpuic1 = r.bpuic1 AND l.bpuic2 = r.bpuic1) AS loop_legs,
    bpuic1 IN (SELECT bpuic1 FROM listed_loops) AS listed
FROM all_rides r
WHERE bpuic1 = bpuic2
GROUP BY bpuic1

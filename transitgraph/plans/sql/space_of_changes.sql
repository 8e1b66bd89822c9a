-- uses: all_rides listed_loops
SELECT
    bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(duration) = count(*) THEN printf('%.2f', sum(duration) / count(*))::DOUBLE END AS avg_duration
FROM all_rides
ANTI JOIN listed_loops USING (bpuic1, bpuic2)
GROUP BY bpuic1, bpuic2

-- uses: consecutive_legs excluded_pairs all_rides listed_loops
WITH connections AS (
    SELECT 'stops' AS graph, service_day, bpuic1, bpuic2, minutes
    FROM consecutive_legs ANTI JOIN excluded_pairs USING (bpuic1, bpuic2)
    UNION ALL
    SELECT 'changes', service_day, bpuic1, bpuic2, duration
    FROM all_rides ANTI JOIN listed_loops USING (bpuic1, bpuic2)
)
SELECT
    graph, service_day, bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(minutes) = count(*) THEN printf('%.2f', sum(minutes) / count(*))::DOUBLE END AS avg_duration
FROM connections
GROUP BY graph, service_day, bpuic1, bpuic2

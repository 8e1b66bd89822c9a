-- uses: consecutive_legs excluded_pairs
SELECT
    bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(minutes) = count(*) THEN printf('%.2f', sum(minutes) / count(*))::DOUBLE END AS avg_duration
FROM consecutive_legs
ANTI JOIN excluded_pairs USING (bpuic1, bpuic2)
GROUP BY bpuic1, bpuic2

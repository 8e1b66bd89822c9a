-- uses: consecutive_legs
SELECT
    bpuic1, bpuic2, count(*) AS legs, count(*) FILTER (minutes IS NULL) AS missing_legs,
    count(*) FILTER (minutes = 0) AS zero_legs, count(*) FILTER (minutes < 0) AS negative_legs,
    avg(minutes) FILTER (minutes > 0) AS positive_mean
FROM consecutive_legs
GROUP BY ALL
HAVING missing_legs + zero_legs + negative_legs > 0

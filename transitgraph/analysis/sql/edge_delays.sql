-- uses: timed_legs
SELECT
    bpuic1, bpuic2, count(*) AS legs, avg(arrival_delay) AS mean_delay,
    avg(arrival_delay - departure_delay) AS mean_gain,
    list(arrival_delay ORDER BY arrival_delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM timed_legs
GROUP BY bpuic1, bpuic2

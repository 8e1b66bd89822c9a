-- uses: space_of_changes all_rides
SELECT bpuic1, bpuic2, num_connections, avg_duration, min(service_day) AS first_day, max(service_day) AS last_day
FROM space_of_changes
JOIN all_rides USING (bpuic1, bpuic2)
GROUP BY ALL

-- uses: consecutive_legs clean_stop_events geodesics
SELECT
    l.service_day, line_text, count(*) AS legs, count(g.km) FILTER (minutes > 0) AS measured_legs,
    sum(g.km) FILTER (minutes > 0) AS km,
    60 * sum(g.km) FILTER (minutes > 0) / sum(minutes) FILTER (minutes > 0 AND g.km IS NOT NULL) AS speed_kmh
FROM consecutive_legs l
JOIN clean_stop_events c ON c.ord = l.ord1
LEFT JOIN geodesics g USING (bpuic1, bpuic2)
GROUP BY l.service_day, line_text

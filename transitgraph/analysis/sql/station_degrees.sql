-- uses: static_graphs
SELECT
    graph, bpuic, count(sent) AS out_degree, count(received) AS in_degree,
    coalesce(sum(sent), 0)::BIGINT AS out_strength, coalesce(sum(received), 0)::BIGINT AS in_strength
FROM (
    SELECT graph, bpuic1 AS bpuic, weight AS sent, NULL AS received FROM static_graphs
    UNION ALL
    SELECT graph, bpuic2, NULL, weight FROM static_graphs
)
GROUP BY graph, bpuic

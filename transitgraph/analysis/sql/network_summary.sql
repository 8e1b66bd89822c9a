-- uses: static_graphs station_degrees
SELECT
    e.graph, nodes, count(*) AS edges, count(*) / (nodes * (nodes - 1)) AS density,
    count(back.weight) / count(*) AS reciprocity, max(a.out_degree) AS max_out_degree,
    CASE WHEN count(DISTINCT a.out_degree) > 1 AND count(DISTINCT b.in_degree) > 1
        THEN corr(a.out_degree, b.in_degree) END AS assortativity
FROM static_graphs e
JOIN (SELECT graph, count(*) AS nodes FROM station_degrees GROUP BY graph) n ON n.graph = e.graph
JOIN station_degrees a ON a.graph = e.graph AND a.bpuic = e.bpuic1
JOIN station_degrees b ON b.graph = e.graph AND b.bpuic = e.bpuic2
LEFT JOIN static_graphs back ON back.graph = e.graph AND back.bpuic1 = e.bpuic2 AND back.bpuic2 = e.bpuic1
GROUP BY e.graph, nodes

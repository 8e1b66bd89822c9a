-- uses: static_graphs
WITH adjacent AS (
    SELECT graph, bpuic1 AS bpuic, bpuic2 AS neighbour FROM static_graphs
    UNION
    SELECT graph, bpuic2, bpuic1 FROM static_graphs
), closed AS (
    SELECT a.graph, a.bpuic, count(*) AS found
    FROM adjacent a
    JOIN adjacent b ON b.graph = a.graph AND b.bpuic = a.bpuic AND b.neighbour > a.neighbour
    JOIN adjacent c ON c.graph = a.graph AND c.bpuic = a.neighbour AND c.neighbour = b.neighbour
    GROUP BY ALL
)
SELECT
    graph, bpuic, neighbours, coalesce(found, 0) AS triangles,
    CASE WHEN neighbours < 2 THEN 0 ELSE triangles / (neighbours * (neighbours - 1) / 2) END AS coefficient
FROM (SELECT graph, bpuic, count(*) AS neighbours FROM adjacent GROUP BY ALL)
LEFT JOIN closed USING (graph, bpuic)

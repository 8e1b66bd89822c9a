-- uses: geodesics node_list space_of_stops
SELECT
    bpuic1, bpuic2, km,
    EXISTS (
        SELECT 1 FROM space_of_stops e
        WHERE least(e.bpuic1, e.bpuic2) = g.bpuic1 AND greatest(e.bpuic1, e.bpuic2) = g.bpuic2
    ) AS linked
FROM geodesics g
WHERE bpuic1 < bpuic2 AND km <= 0.3
    AND bpuic1 IN (SELECT bpuic FROM node_list) AND bpuic2 IN (SELECT bpuic FROM node_list)

-- uses: track_graph track_distances shortcut_links
SELECT
    bpuic1, bpuic2,
    CASE WHEN line_count IS NULL THEN 'graph_only' WHEN g.bpuic1 IS NULL THEN 'lines_only' ELSE 'both' END AS status,
    witness_trips IS NOT NULL AS is_shortcut
FROM track_graph g
FULL JOIN (SELECT * FROM track_distances WHERE bpuic1 <> bpuic2) USING (bpuic1, bpuic2)
LEFT JOIN shortcut_links USING (bpuic1, bpuic2)

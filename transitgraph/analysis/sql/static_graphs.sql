-- uses: space_of_stops space_of_changes track_graph
SELECT 'stops' AS graph, bpuic1, bpuic2, num_connections AS weight FROM space_of_stops WHERE bpuic1 <> bpuic2
UNION ALL SELECT 'changes', bpuic1, bpuic2, num_connections FROM space_of_changes WHERE bpuic1 <> bpuic2
UNION ALL SELECT 'stations', bpuic1, bpuic2, 1 FROM track_graph
UNION ALL SELECT 'stations', bpuic2, bpuic1, 1 FROM track_graph

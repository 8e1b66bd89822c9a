-- uses: track_links
SELECT DISTINCT bpuic1, bpuic2 FROM track_links WHERE bpuic1 <> bpuic2

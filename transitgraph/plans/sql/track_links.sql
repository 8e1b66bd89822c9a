-- uses: undirected_links shortcut_links resolved_additions
SELECT bpuic1, bpuic2, 'observed' AS origin
FROM undirected_links l
ANTI JOIN shortcut_links USING (bpuic1, bpuic2)
WHERE NOT EXISTS (
    SELECT 1 FROM edge_patches p
    WHERE patch_kind = 'remove' AND least(p.name1, p.name2) = l.name1 AND greatest(p.name1, p.name2) = l.name2
)
UNION ALL
SELECT bpuic1, bpuic2, 'added' FROM resolved_additions

SELECT a.number AS bpuic1, b.number AS bpuic2, name1, name2
FROM edge_patches
JOIN service_points a ON a.designationofficial = name1
JOIN service_points b ON b.designationofficial = name2
WHERE patch_kind = 'exclude'

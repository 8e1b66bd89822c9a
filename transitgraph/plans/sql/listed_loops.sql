SELECT number AS bpuic1, number AS bpuic2, name1, name2
FROM edge_patches
JOIN service_points ON designationofficial = name1
WHERE patch_kind = 'loop'

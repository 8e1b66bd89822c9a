-- uses: track_graph node_list
WITH points AS (
    SELECT
        bpuic,
        array_value(
            cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))
        ) AS p
    FROM node_list
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), arcs AS (
    SELECT
        bpuic1, bpuic2, one.p AS a, other.p AS b, array_cross_product(one.p, other.p) AS normal,
        sqrt(array_inner_product(normal, normal)) AS sine
    FROM track_graph JOIN points one ON one.bpuic = bpuic1 JOIN points other ON other.bpuic = bpuic2
), beside AS (
    SELECT bpuic1, bpuic2, bpuic, 6371000 * asin(least(abs(array_inner_product(normal, p)) / sine, 1)) AS metres
    FROM arcs, points
    WHERE sine > 1e-12
        AND array_inner_product(array_cross_product(a, p), normal) > 1e-12 * sine
        AND array_inner_product(array_cross_product(p, b), normal) > 1e-12 * sine
)
SELECT
    bpuic1, bpuic2, count(*) AS stations_passed, min((round(metres), bpuic))[2] AS nearest_bpuic,
    min(round(metres))::BIGINT AS offset_metres
FROM beside
WHERE metres <= 500
GROUP BY bpuic1, bpuic2

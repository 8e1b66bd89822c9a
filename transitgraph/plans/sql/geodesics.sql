-- uses: consecutive_legs track_links
-- Vincenty's iteration, for every pair that a leg or link joins or that lies at nearly one latitude.
WITH RECURSIVE positions AS (
    SELECT number, wgs84north, radians(wgs84east) AS east, atan((1 - 1 / 298.257223563) * tan(radians(wgs84north))) AS u
    FROM service_points
    WHERE wgs84north BETWEEN -90 AND 90 AND wgs84east BETWEEN -180 AND 180
), pairs AS (
    SELECT bpuic1, bpuic2 FROM consecutive_legs
    UNION
    SELECT bpuic1, bpuic2 FROM track_links
    UNION
    SELECT a.number, b.number
    FROM positions a JOIN positions b ON b.wgs84north BETWEEN a.wgs84north - 0.003 AND a.wgs84north + 0.003
), steps (bpuic1, bpuic2, u1, u2, span, step, omega, sigma, cos_sq, middle) AS (
    SELECT bpuic1, bpuic2, a.u, b.u, b.east - a.east, 0, b.east - a.east, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM pairs JOIN positions a ON a.number = bpuic1 JOIN positions b ON b.number = bpuic2
    UNION ALL
    SELECT
        bpuic1, bpuic2, u1, u2, span, step + 1,
        span + (1 - c) * f * sin_az * (arc + c * sin_arc * (mid + c * cos_arc * (2 * mid * mid - 1))),
        arc, cos_az_sq, mid
    FROM (
        SELECT
            *,
            1 / 298.257223563 AS f,
            sqrt(pow(cos(u2) * sin(omega), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(omega), 2)) AS sin_arc,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(omega) AS cos_arc,
            atan2(sin_arc, cos_arc) AS arc,
            coalesce(cos(u1) * cos(u2) * sin(omega) / nullif(sin_arc, 0), 0) AS sin_az,
            1 - sin_az * sin_az AS cos_az_sq,
            coalesce(cos_arc - 2 * sin(u1) * sin(u2) / nullif(cos_az_sq, 0), 0) AS mid,
            f / 16 * cos_az_sq * (4 + f * (4 - 3 * cos_az_sq)) AS c
        FROM steps
        WHERE step < 20
    )
), series AS (
    SELECT
        *,
        cos_sq * (pow(6378.137 / 6356.752314245179, 2) - 1) AS u,
        1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
        u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b
    FROM steps
    WHERE step = 20
)
SELECT
    bpuic1, bpuic2,
    6356.752314245179 * a * (sigma - b * sin(sigma) * (middle + b / 4 * (
        cos(sigma) * (2 * middle * middle - 1)
        - b / 6 * middle * (4 * pow(sin(sigma), 2) - 3) * (4 * middle * middle - 3)
    ))) AS km
FROM series

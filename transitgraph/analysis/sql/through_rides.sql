-- uses: distinct_calls train_rotations all_rides
WITH stretches AS (
    SELECT
        *, count_if(turns_back IS NOT FALSE) OVER (PARTITION BY service_day, first_trip_id ORDER BY trip_no) AS stretch
    FROM train_rotations
), calls AS (
    SELECT *, time_no = count(*) OVER (PARTITION BY service_day, trip_id) AS ends_trip
    FROM distinct_calls JOIN stretches USING (service_day, trip_id)
), rides AS (
    SELECT a.bpuic AS bpuic1, b.bpuic AS bpuic2, date_diff('minute', a.departure, b.arrival) AS duration
    FROM calls a JOIN calls b USING (service_day, first_trip_id, stretch)
    WHERE a.trip_no < b.trip_no AND NOT a.ends_trip AND b.time_no > 1 AND a.bpuic <> b.bpuic
)
SELECT
    bpuic1, bpuic2, count(*) AS num_connections,
    CASE WHEN count(duration) = count(*) THEN printf('%.2f', sum(duration) / count(*))::DOUBLE END AS avg_duration,
    direct IS NULL AS only_through
FROM rides LEFT JOIN (SELECT DISTINCT bpuic1, bpuic2, true AS direct FROM all_rides) USING (bpuic1, bpuic2)
GROUP BY bpuic1, bpuic2, direct

-- uses: distinct_calls
-- The fit at a slot is the greatest, over all first slots up to it, of the least mean up to any last slot from it on.
WITH slots AS (
    SELECT
        ord, min(ord) OVER (PARTITION BY service_day, trip_id) AS trip, 2 * feed_no + leaving AS slot,
        date_diff('minute', service_day::TIMESTAMP, if(leaving = 1, departure, arrival)) AS minute
    FROM distinct_calls, range(2) sides(leaving)
), means AS (
    SELECT trip, a.slot AS first_slot, b.slot, avg(b.minute) OVER (PARTITION BY trip, a.slot ORDER BY b.slot) AS mean
    FROM slots a JOIN slots b USING (trip)
    WHERE a.slot <= b.slot AND a.minute IS NOT NULL AND b.minute IS NOT NULL
), fits AS (
    SELECT trip, slot, {'slot': slot, 'fit': max(least_mean)} AS known
    FROM (SELECT *, min(mean) OVER (PARTITION BY trip, first_slot ORDER BY slot DESC) AS least_mean FROM means)
    GROUP BY trip, slot
), spans AS (
    SELECT
        *,
        max(known) OVER (PARTITION BY trip ORDER BY slot) AS a,
        min(known) OVER (PARTITION BY trip ORDER BY slot DESC) AS b
    FROM slots LEFT JOIN fits USING (trip, slot)
), results AS (
    SELECT *, coalesce(known.fit, a.fit + (b.fit - a.fit) * (slot - a.slot) / (b.slot - a.slot)) AS result FROM spans
)
SELECT
    ord, service_day, trip_id, bpuic,
    max(result) FILTER (slot % 2 = 0) AS arrival_minute,
    max(result) FILTER (slot % 2 = 1) AS departure_minute,
    bool_or(coalesce(abs(result - minute) > 0.000001, result IS NOT NULL)) AS changed
FROM distinct_calls JOIN results USING (ord)
GROUP BY ALL

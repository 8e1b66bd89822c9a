-- uses: stop_patterns
WITH patterns AS (
    SELECT row_number() OVER (ORDER BY pattern) AS number, string_split(pattern, '>') AS stations, trips
    FROM stop_patterns
), suffixes AS (
    SELECT number, trips, unnest([stations[place:] FOR place IN range(1, len(stations) - 1)]) AS suffix FROM patterns
), held AS (
    SELECT DISTINCT number, trips, unnest([suffix[:stops] FOR stops IN range(3, len(suffix) + 1)]) AS run FROM suffixes
), shared AS (
    SELECT run, count(*) AS patterns, sum(trips)::BIGINT AS trips
    FROM held
    WHERE NOT list_contains(run, '?')
    GROUP BY run
    HAVING count(*) > 1
)
SELECT array_to_string(run, '>') AS run, len(run) AS stops, patterns, trips
FROM shared ANTI JOIN (SELECT unnest([run[2:], run[:-2]]) AS run, patterns FROM shared) USING (run, patterns)

-- uses: upsert_station_traffic
SELECT
    number AS bpuic, designationofficial AS station_name, cantonname AS canton, municipalityname AS municipality,
    businessorganisationdescriptionen AS company, wgs84east AS longitude, wgs84north AS latitude, height AS elevation,
    avg_daily_traffic, avg_daily_traffic_weekdays, avg_daily_traffic_weekends
FROM service_points
LEFT JOIN upsert_station_traffic t ON t.bpuic = number

-- uses: link_serving_trips stop_patterns
SELECT * FROM link_serving_trips SEMI JOIN stop_patterns USING (service_day, trip_id)

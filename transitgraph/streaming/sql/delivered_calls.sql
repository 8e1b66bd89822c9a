-- uses: clean_stop_events
SELECT c.*, file_date FROM clean_stop_events c JOIN stop_events USING (ord)

SELECT * FROM journey_records ORDER BY conversion_id, session_id LIMIT 5

SELECT conv_id AS conversion_id, count(DISTINCT session_id) AS num_unique_sessions FROM journeys GROUP BY conv_id

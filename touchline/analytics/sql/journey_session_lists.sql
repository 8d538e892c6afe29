SELECT conv_id AS conversion_id, ((place - 1) // 3000)::INT AS piece, list(session_id ORDER BY place) AS session_ids,
    length AS num_unique_sessions
FROM journeys GROUP BY ALL

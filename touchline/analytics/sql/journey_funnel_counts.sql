SELECT 'sessions' AS stage, count(*) AS row_count FROM session_sources
UNION ALL SELECT 'conversions', count(*) FROM conversions
UNION ALL SELECT 'pairs', count(*) FROM session_sources JOIN conversions USING (user_id)
UNION ALL SELECT 'journey_rows', count(*) FROM journeys

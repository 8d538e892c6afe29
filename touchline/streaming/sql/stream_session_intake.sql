SELECT DISTINCT * EXCLUDE (seen_at) FROM timed_session_feed WHERE COLUMNS(*) IS NOT NULL

SELECT user_id, (row_number() OVER (ORDER BY journey_rows DESC, sessions DESC, user_id))::INT AS rank, sessions,
    conversions, journey_rows, longest_journey
FROM (
    SELECT user_id, coalesce(COLUMNS('^(sessions|conversions|journey_rows|longest_journey)$'), 0)
    FROM (SELECT user_id, count(*) AS sessions FROM session_sources GROUP BY ALL)
    FULL JOIN (SELECT user_id, count(*) AS conversions FROM conversions GROUP BY ALL) USING (user_id)
    FULL JOIN (
        SELECT user_id, count(*) AS journey_rows, max(length) AS longest_journey FROM journeys GROUP BY ALL
    ) USING (user_id)
)
QUALIFY rank <= 100

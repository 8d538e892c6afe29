SELECT merged.*,
    CASE WHEN stored.session_id IS NULL THEN 'inserted' WHEN merged = stored THEN 'unchanged' ELSE 'updated' END
        AS outcome
FROM (
    SELECT session_id, user_id, event_date, event_time, channel_name, holder_engagement, closer_engagement,
        impression_interaction
    FROM merged_sessions
) AS merged
LEFT JOIN session_sources AS stored ON merged.session_id = stored.session_id

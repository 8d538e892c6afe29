WITH deliveries AS (
    SELECT 'session_feed' AS feed, delivery_id, session_id AS row_key, 'event' AS clock, event_date AS date,
        event_time AS time,
        CASE
            WHEN session_id IS NULL THEN 'session_id'
            WHEN user_id IS NULL THEN 'user_id'
            WHEN event_date IS NULL THEN 'event_date'
            WHEN event_time IS NULL THEN 'event_time'
            WHEN channel_name IS NULL THEN 'channel_name'
            WHEN holder_engagement IS NULL THEN 'holder_engagement'
            WHEN closer_engagement IS NULL THEN 'closer_engagement'
            WHEN impression_interaction IS NULL THEN 'impression_interaction'
        END AS missing
    FROM session_feed
    UNION ALL
    SELECT 'conversion_feed', delivery_id, conv_id, 'conv', conv_date, conv_time,
        CASE
            WHEN conv_id IS NULL THEN 'conv_id'
            WHEN user_id IS NULL THEN 'user_id'
            WHEN conv_date IS NULL THEN 'conv_date'
            WHEN conv_time IS NULL THEN 'conv_time'
            WHEN revenue IS NULL THEN 'revenue'
        END
    FROM conversion_feed
    UNION ALL
    SELECT 'cost_feed', delivery_id, session_id, NULL, NULL, NULL, if(session_id IS NULL, 'session_id', NULL)
    FROM cost_feed
), judged AS (
    SELECT *,
        CASE
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM date THEN 'bad_date'
            WHEN strftime(try_strptime(time, '%H:%M:%S'), '%H:%M:%S') IS DISTINCT FROM time THEN 'bad_time'
        END AS reason
    FROM deliveries
)
SELECT feed, delivery_id, row_key, reason, coalesce(missing, replace(reason, 'bad', clock)) AS column_name,
    count(*) AS copies
FROM judged WHERE reason IS NOT NULL GROUP BY ALL

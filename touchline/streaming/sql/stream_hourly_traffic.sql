SELECT channel_name, strftime(seen_at, '%Y-%m-%d %H:00:00') AS hour_start, count(*) AS sessions,
    count(DISTINCT user_id) AS users, count(*) FILTER (holder_engagement = 1) AS holder_sessions,
    count(*) FILTER (closer_engagement = 1) AS closer_sessions,
    count(*) FILTER (impression_interaction = 1) AS impressions
FROM fed_sessions GROUP BY 1, 2

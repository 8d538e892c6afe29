SELECT user_id, count(*) AS open_sessions, first(channel_name ORDER BY seen_at, session_id) AS first_channel,
    strftime(min(seen_at), '%Y-%m-%d %H:%M:%S') AS first_seen,
    last(channel_name ORDER BY seen_at, session_id) AS last_channel,
    strftime(max(seen_at), '%Y-%m-%d %H:%M:%S') AS last_seen
FROM fed_sessions
WHERE NOT EXISTS (FROM fed_orders WHERE fed_orders.user_id = fed_sessions.user_id AND ordered_at >= seen_at)
GROUP BY user_id

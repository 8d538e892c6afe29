SELECT from_channel, channel_name AS to_channel, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share, avg(gap) AS mean_gap_seconds
FROM (
    SELECT *, lag(channel_name) OVER timeline AS from_channel,
        date_diff('second', lag(seen_at) OVER timeline, seen_at) AS gap
    FROM visits WINDOW timeline AS (PARTITION BY user_id ORDER BY seen_at, session_id)
)
WHERE from_channel IS NOT NULL GROUP BY 1, 2

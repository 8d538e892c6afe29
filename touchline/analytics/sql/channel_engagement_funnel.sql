WITH entrants AS (
    SELECT user_id, first(channel_name ORDER BY seen_at, session_id) AS channel_name,
        min(seen_at) FILTER (holder_engagement = 1) AS interested_at
    FROM visits GROUP BY user_id
), closers AS (
    SELECT user_id, min(seen_at) AS closing_at FROM visits JOIN entrants USING (user_id)
    WHERE closer_engagement = 1 AND seen_at >= interested_at GROUP BY user_id
), buyers AS (
    SELECT DISTINCT user_id FROM closers JOIN purchases USING (user_id) WHERE ordered_at >= closing_at
)
SELECT channel_name, count(*) AS users, count(interested_at) AS interested, count(closing_at) AS closing,
    count(buyers.user_id) AS converted
FROM entrants LEFT JOIN closers USING (user_id) LEFT JOIN buyers USING (user_id) GROUP BY channel_name

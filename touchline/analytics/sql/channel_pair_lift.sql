WITH exposures AS (
    SELECT DISTINCT user_id, channel_name, first_order IS NOT NULL AS bought
    FROM visits LEFT JOIN (SELECT user_id, min(ordered_at) AS first_order FROM purchases GROUP BY ALL) USING (user_id)
    WHERE first_order IS NULL OR seen_at <= first_order
)
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS users,
    count(*) FILTER (a.bought) AS buyers, buyers / users AS conversion_rate,
    conversion_rate / (SELECT nullif(avg(bought::INT), 0) FROM (SELECT DISTINCT user_id, bought FROM exposures)) AS lift
FROM exposures AS a JOIN exposures AS b ON a.user_id = b.user_id AND a.channel_name < b.channel_name GROUP BY 1, 2

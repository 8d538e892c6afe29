WITH users AS (
    SELECT channel_name, coalesce(sum(cost), 0) AS c, coalesce(sum(ihc_revenue), 0) AS r
    FROM scored_sessions GROUP BY channel_name, user_id
), channels AS (
    SELECT channel_name, sum(r) / sum(c) AS roas FROM users GROUP BY channel_name HAVING sum(c) > 0
)
SELECT channel_name, roas, sqrt(sum(pow(r - roas * c, 2))) / sum(c) AS std_error,
    roas - 1.959963984540054 * std_error AS low, roas + 1.959963984540054 * std_error AS high
FROM users JOIN channels USING (channel_name) GROUP BY 1, 2

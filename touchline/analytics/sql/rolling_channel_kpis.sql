WITH calendar AS (
    SELECT channel_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today
    FROM dated_sessions GROUP BY channel_name
)
SELECT *, coalesce(cost_7d / nullif(ihc_7d, 0), 0) AS cpo_7d, coalesce(revenue_7d / nullif(cost_7d, 0), 0) AS roas_7d
FROM (
    SELECT calendar.channel_name, strftime(today, '%Y-%m-%d') AS date, coalesce(sum(cost), 0) AS cost_7d,
        coalesce(sum(ihc), 0) AS ihc_7d, coalesce(sum(ihc_revenue), 0) AS revenue_7d
    FROM calendar LEFT JOIN scored_sessions
        ON calendar.channel_name = scored_sessions.channel_name AND day BETWEEN today - 6 AND today
    GROUP BY 1, 2
)

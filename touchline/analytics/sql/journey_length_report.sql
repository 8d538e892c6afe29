SELECT coalesce(length, 0) AS sessions, count(*) AS conversions, sum(revenue) AS revenue,
    avg(coalesce(cost, 0)) AS mean_journey_cost,
    sum(count(*)) OVER (ORDER BY sessions) / sum(count(*)) OVER () AS cumulative_share
FROM conversions LEFT JOIN (
    SELECT conv_id, length, sum(cost) AS cost FROM journeys LEFT JOIN session_costs USING (session_id) GROUP BY ALL
) USING (conv_id)
GROUP BY 1

SELECT channel_name, conv_date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue, sum(part) AS journey_cost
FROM (
    SELECT *, coalesce(cost, 0) / count(*) OVER (PARTITION BY session_id) AS part
    FROM credited LEFT JOIN session_costs USING (session_id)
)
GROUP BY ALL

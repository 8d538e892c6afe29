SELECT channel_name, event_date AS date, count(*) AS sessions, count(fed_costs.session_id) AS billed_sessions,
    if(billed_sessions > 0, coalesce(sum(cost), 0), NULL) AS cost
FROM fed_sessions LEFT JOIN fed_costs USING (session_id) GROUP BY 1, 2

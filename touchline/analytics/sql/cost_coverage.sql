SELECT channel_name,
    CASE
        WHEN session_sources.session_id IS NULL THEN 'orphan'
        WHEN session_costs.session_id IS NULL THEN 'no_cost_row'
        ELSE coalesce(['negative', 'zero', 'positive'][sign(cost) + 2], 'null_cost')
    END AS status,
    count(*) AS row_count, coalesce(sum(cost), 0) AS cost
FROM session_sources FULL JOIN session_costs USING (session_id) GROUP BY 1, 2

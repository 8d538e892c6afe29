SELECT channel_name, if(impression_interaction = 1, 'view', 'click') AS interaction, count(*) AS sessions,
    coalesce(sum(cost), 0) AS cost, coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc_revenue), 0) AS ihc_revenue,
    coalesce(sum(view_only_ihc), 0) AS view_only_ihc
FROM session_sources
LEFT JOIN session_costs USING (session_id)
LEFT JOIN (
    SELECT session_id, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue, sum(ihc) FILTER (unclicked) AS view_only_ihc
    FROM (SELECT *, bool_and(impression_interaction = 1) OVER (PARTITION BY conv_id) AS unclicked FROM credited)
    GROUP BY session_id
) USING (session_id)
GROUP BY 1, 2

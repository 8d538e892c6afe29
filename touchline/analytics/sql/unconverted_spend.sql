SELECT channel_name, sum(cost) AS cost, sum(if(earned, cost, 0)) AS credited_cost,
    sum(if(NOT earned, cost, 0)) AS uncredited_cost, sum(if(earned IS NULL, cost, 0)) AS unconverted_cost,
    coalesce(unconverted_cost / nullif(sum(cost), 0), 0) AS unconverted_share
FROM billed LEFT JOIN (SELECT session_id, max(ihc) > 0 AS earned FROM credited GROUP BY ALL) USING (session_id)
GROUP BY channel_name

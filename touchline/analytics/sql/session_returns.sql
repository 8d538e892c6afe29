SELECT session_id, channel_name, event_date, cost, ihc, ihc_revenue
FROM billed FULL JOIN (
    SELECT session_id, channel_name, event_date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
    FROM credited GROUP BY ALL
) USING (session_id, channel_name, event_date)

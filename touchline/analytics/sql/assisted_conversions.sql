SELECT channel_name, count(*) FILTER (closes) AS closed, count(*) FILTER (assists) AS assisted,
    sum(if(closes, revenue, 0)) AS closed_revenue, sum(if(assists, revenue, 0)) AS assisted_revenue,
    assisted / nullif(closed, 0) AS assist_ratio
FROM (
    SELECT conv_id, revenue, channel_name, bool_or(place = length) AS closes, bool_or(place < length) AS assists
    FROM journeys GROUP BY ALL
)
GROUP BY channel_name

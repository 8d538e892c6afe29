WITH weighed AS (
    SELECT *, pow(0.5, date_diff('second', seen_at, max(seen_at) OVER (PARTITION BY conv_id)) / 604800) AS weight
    FROM journeys
)
SELECT channel_name, event_date AS date, sum(share) AS orders, sum(share * revenue) AS revenue
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY conv_id) AS share FROM weighed)
GROUP BY ALL

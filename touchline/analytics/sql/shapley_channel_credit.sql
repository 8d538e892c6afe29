SELECT channel_name, count(*) AS journeys, sum(share) AS orders, sum(share * revenue) AS revenue
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY conv_id) AS share
    FROM (SELECT DISTINCT conv_id, revenue, channel_name FROM journeys)
)
GROUP BY ALL

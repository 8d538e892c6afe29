SELECT model, channel_name, sum(share) AS orders, sum(share * revenue) AS revenue
FROM (
    SELECT *, unnest(['first_touch', 'last_touch', 'linear', 'position_based']) AS model,
        unnest([
            (place = 1)::DOUBLE,
            (place = length)::DOUBLE,
            1 / length,
            CASE WHEN length <= 2 THEN 1 / length WHEN place IN (1, length) THEN 0.4 ELSE 0.2 / (length - 2) END
        ]) AS share
    FROM journeys
)
GROUP BY ALL

WITH known AS (
    SELECT market_id, households, paused_channel, date, date >= '2025-04-07' AS during, sum(revenue) AS revenue
    FROM market_sales JOIN markets USING (market_id)
    WHERE households > 0 AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
    GROUP BY ALL
), changes AS (
    SELECT channel_name, market_id, paused_channel IS NULL AS is_control,
        avg(revenue / households) FILTER (during) - avg(revenue / households) FILTER (NOT during) AS sold,
        avg(coalesce(cost, 0) / households) FILTER (during)
            - avg(coalesce(cost, 0) / households) FILTER (NOT during) AS spent
    FROM known
    JOIN (SELECT DISTINCT paused_channel AS channel_name FROM markets)
        ON channel_name = coalesce(paused_channel, channel_name)
    LEFT JOIN (SELECT market_id, date, channel_name, sum(cost) AS cost FROM market_spend GROUP BY ALL)
        USING (market_id, date, channel_name)
    GROUP BY ALL HAVING sold IS NOT NULL
)
SELECT channel_name, count(*) FILTER (NOT is_control) AS test_markets, count(*) FILTER (is_control) AS control_markets,
    avg(sold) FILTER (NOT is_control) - avg(sold) FILTER (is_control) AS revenue_change,
    avg(spent) FILTER (NOT is_control) - avg(spent) FILTER (is_control) AS cost_change,
    sqrt(var_samp(sold) FILTER (NOT is_control) / test_markets + var_samp(sold) FILTER (is_control) / control_markets)
        AS std_error,
    revenue_change / nullif(cost_change, 0) AS incremental_roas
FROM changes GROUP BY channel_name HAVING test_markets > 0

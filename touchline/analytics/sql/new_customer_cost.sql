WITH kinds AS (
    SELECT conv_id, row_number() OVER (PARTITION BY user_id ORDER BY ordered_at, conv_id) = 1 AS is_new FROM purchases
), credit AS (
    SELECT channel_name, sum(ihc) FILTER (is_new) AS new_orders, sum(ihc) FILTER (NOT is_new) AS repeat_orders,
        sum(ihc * revenue) FILTER (is_new) AS new_revenue, sum(ihc * revenue) FILTER (NOT is_new) AS repeat_revenue
    FROM credited JOIN kinds USING (conv_id) GROUP BY channel_name
), spend AS (
    SELECT channel_name, sum(cost) AS cost FROM session_sources LEFT JOIN session_costs USING (session_id) GROUP BY ALL
)
SELECT channel_name, coalesce(COLUMNS('^(cost|new_.*|repeat_.*)$'), 0),
    coalesce(cost / nullif(new_orders, 0), 0) AS cost_per_new_customer
FROM spend LEFT JOIN credit USING (channel_name)

SELECT merged.*, stored.revenue AS previous_revenue,
    CASE WHEN stored.conv_id IS NULL THEN 'inserted' WHEN merged = stored THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT conv_id, user_id, conv_date, conv_time, revenue FROM merged_orders) AS merged
LEFT JOIN conversions AS stored ON merged.conv_id = stored.conv_id

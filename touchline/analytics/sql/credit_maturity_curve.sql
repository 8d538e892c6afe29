SELECT *, sum(ihc) OVER (channel ORDER BY lag_days) / sum(ihc) OVER channel AS matured_share
FROM (
    SELECT channel_name, (ordered_at::DATE - day)::INT AS lag_days, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
    FROM credited WHERE ihc > 0 GROUP BY 1, 2
)
WINDOW channel AS (PARTITION BY channel_name)

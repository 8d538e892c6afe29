SELECT *, coalesce(cost / nullif(ihc, 0), 0) AS cpo, coalesce(ihc_revenue / nullif(cost, 0), 0) AS roas
FROM (
    SELECT grain, period, channel_name, coalesce(sum(cost), 0) AS cost, coalesce(sum(ihc), 0) AS ihc,
        coalesce(sum(ihc_revenue), 0) AS ihc_revenue
    FROM (
        SELECT *, unnest(['week', 'month', 'all']) AS grain,
            unnest([strftime(date_trunc('week', day), '%Y-%m-%d'), strftime(day, '%Y-%m'), 'all']) AS period
        FROM scored_sessions WHERE day IS NOT NULL AND (cost IS NOT NULL OR ihc IS NOT NULL)
    )
    GROUP BY grain, period, ROLLUP (channel_name)
)

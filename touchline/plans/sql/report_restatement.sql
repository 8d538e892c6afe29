SELECT channel_name, date,
    coalesce(earlier.cost, 0) AS cost_before, coalesce(later.cost, 0) AS cost_after,
    coalesce(earlier.ihc, 0) AS ihc_before, coalesce(later.ihc, 0) AS ihc_after,
    coalesce(earlier.ihc_revenue, 0) AS revenue_before, coalesce(later.ihc_revenue, 0) AS revenue_after
FROM rule_totals AS earlier FULL JOIN merged_totals AS later USING (channel_name, date)

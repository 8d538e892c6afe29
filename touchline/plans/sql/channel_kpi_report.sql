SELECT *,
    coalesce(round_even(cost / nullif(ihc, 0) * 1e3, 0) / 1e3, 0) AS cpo,
    coalesce(round_even(ihc_revenue / nullif(cost, 0) * 1e3, 0) / 1e3, 0) AS roas
FROM (
    SELECT channel_name, date, round_even(round(cost * 1e2, 7), 0) / 1e2 AS cost,
        round_even(round(coalesce(ihc, 0) * 1e3, 7), 0) / 1e3 AS ihc,
        round_even(round(coalesce(ihc_revenue, 0) * 1e3, 7), 0) / 1e3 AS ihc_revenue
    FROM rule_totals
)

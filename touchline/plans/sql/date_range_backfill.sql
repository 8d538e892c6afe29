SELECT channel_name, date, round_even(round(cost * 1e2, 7), 0) / 1e2 AS cost,
    round_even(round(coalesce(ihc, 0) * 1e3, 7), 0) / 1e3 AS ihc,
    round_even(round(coalesce(ihc_revenue, 0) * 1e3, 7), 0) / 1e3 AS ihc_revenue
FROM rule_totals
WHERE date IN (SELECT event_date FROM dated_sessions WHERE day BETWEEN DATE '2025-03-10' AND DATE '2025-03-23')

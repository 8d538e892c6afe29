SELECT channel_name, date, round_even(round(cost * 1e2, 7), 0) / 1e2 AS cost,
    round_even(round(ihc * 1e3, 7), 0) / 1e3 AS ihc,
    round_even(round(ihc_revenue * 1e3, 7), 0) / 1e3 AS ihc_revenue
FROM archive_totals

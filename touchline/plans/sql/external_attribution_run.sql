WITH pieces AS (
    SELECT *, (place - 1) % 3000 AS place_in_piece, least(length - (place - 1) // 3000 * 3000, 3000) AS size
    FROM journeys
), shares AS (
    SELECT *, ((place_in_piece = 0)::INT + (place_in_piece = size - 1)::INT + 1 / size) / 3 / ceil(length / 3000) AS share
    FROM pieces
), totals AS (
    SELECT channel_name, event_date AS date, sum(share) AS ihc, sum(share * revenue) AS ihc_revenue
    FROM shares GROUP BY ALL
)
SELECT *,
    coalesce(round_even(cost / nullif(ihc, 0) * 1e3, 0) / 1e3, 0) AS cpo,
    coalesce(round_even(ihc_revenue / nullif(cost, 0) * 1e3, 0) / 1e3, 0) AS roas
FROM (
    SELECT channel_name, date, round_even(round(cost * 1e2, 7), 0) / 1e2 AS cost,
        round_even(round(coalesce(ihc, 0) * 1e3, 7), 0) / 1e3 AS ihc,
        round_even(round(coalesce(ihc_revenue, 0) * 1e3, 7), 0) / 1e3 AS ihc_revenue
    FROM channel_costs FULL JOIN totals USING (channel_name, date)
)

SELECT conv_id, session_id, channel_name, ihc, ihc * revenue AS ihc_revenue
FROM (
    SELECT *, (
        (row_number() OVER (journey ORDER BY seen_at, session_id) = 1)::INT
        + coalesce((holder_engagement = 1)::INT / nullif(sum((holder_engagement = 1)::INT) OVER journey, 0),
            1 / count(*) OVER journey)
        + (row_number() OVER (journey ORDER BY closer_engagement = 1 DESC, seen_at DESC, session_id DESC) = 1)::INT
    ) / 3 AS ihc
    FROM visits JOIN fed_orders USING (user_id) WHERE seen_at <= ordered_at
    WINDOW journey AS (PARTITION BY conv_id)
)

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ordered_at, conv_id) AS order_number FROM purchases
), assigned AS (
    SELECT * FROM visits JOIN numbered USING (user_id) WHERE seen_at <= ordered_at
    QUALIFY order_number = min(order_number) OVER (PARTITION BY session_id)
)
SELECT session_id, conv_id, order_number, (
    (row_number() OVER (journey ORDER BY seen_at, session_id) = 1)::INT
    + coalesce((holder_engagement = 1)::INT / nullif(sum((holder_engagement = 1)::INT) OVER journey, 0),
        1 / count(*) OVER journey)
    + (row_number() OVER (journey ORDER BY closer_engagement = 1 DESC, seen_at DESC, session_id DESC) = 1)::INT
) / 3 AS ihc
FROM assigned WINDOW journey AS (PARTITION BY conv_id)

WITH marked AS (
    SELECT *, coalesce(ordered_at <= lag(ordered_at) OVER alike + INTERVAL 60 SECOND, false) AS is_duplicate
    FROM purchases WINDOW alike AS (PARTITION BY user_id, revenue ORDER BY ordered_at, conv_id)
), chained AS (
    SELECT *, sum((NOT is_duplicate)::INT) OVER (PARTITION BY user_id, revenue ORDER BY ordered_at, conv_id) AS chain
    FROM marked
)
SELECT conv_id, user_id, revenue, first_value(conv_id) OVER links AS original_conv_id,
    date_diff('second', min(ordered_at) OVER links, ordered_at) AS seconds_after
FROM chained
WINDOW links AS (PARTITION BY user_id, revenue, chain ORDER BY ordered_at, conv_id)
QUALIFY is_duplicate

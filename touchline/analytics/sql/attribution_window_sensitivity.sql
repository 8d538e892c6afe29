SELECT window_days, channel_name, count(DISTINCT conv_id) AS journeys, sum(ihc) AS ihc,
    sum(ihc * revenue) AS ihc_revenue
FROM (
    SELECT *, (
        (place = min(place) OVER journey)::INT
        + coalesce((holder_engagement = 1)::INT / nullif(sum((holder_engagement = 1)::INT) OVER journey, 0),
            1 / count(*) OVER journey)
        + (row_number() OVER (journey ORDER BY closer_engagement = 1 DESC, place DESC) = 1)::INT
    ) / 3 AS ihc
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS window_days FROM journeys)
    WHERE date_diff('second', seen_at, ordered_at) <= window_days * 86400
    WINDOW journey AS (PARTITION BY conv_id, window_days)
)
GROUP BY ALL

SELECT channel_name, count(*) AS journey_rows, count(DISTINCT conv_id) AS journeys,
    count(DISTINCT conv_id) FILTER (length > 1) AS multi_session_journeys,
    count(*) FILTER (holder_engagement = 1) AS holder_rows,
    count(*) FILTER (closer_engagement = 1) AS closer_rows,
    count(*) FILTER (seen_at = ordered_at) AS flagged_rows,
    count(DISTINCT conv_id) >= 10000 AS enough
FROM journeys GROUP BY ROLLUP (channel_name)

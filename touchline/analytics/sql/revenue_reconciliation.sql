SELECT conv_date,
    CASE
        WHEN ordered_at IS NULL THEN 'bad_time'
        WHEN user_id NOT IN (SELECT user_id FROM session_sources) THEN 'unknown_user'
        WHEN conv_id NOT IN (SELECT conv_id FROM journeys) THEN 'no_earlier_session'
        WHEN credit IS NULL THEN 'unscored'
        ELSE 'scored'
    END AS status,
    count(*) AS conversions, sum(revenue) AS revenue, coalesce(sum(revenue * credit), 0) AS credited_revenue
FROM dated_orders LEFT JOIN (
    SELECT conversion_id AS conv_id, sum(coalesce(ihc, 0)) AS credit
    FROM scores JOIN session_sources USING (session_id) GROUP BY ALL
) USING (conv_id)
GROUP BY 1, 2

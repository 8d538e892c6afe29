SELECT conv_id, conversions.revenue, coalesce(basis, 'none') AS basis, session_id, channel_name,
    date_diff('second', seen_at, ordered_at) AS seconds_before
FROM conversions LEFT JOIN (
    SELECT *, if(cost > 0, 'paid', 'unpaid') AS basis FROM journeys LEFT JOIN session_costs USING (session_id)
    QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY basis, place DESC) = 1
) USING (conv_id)

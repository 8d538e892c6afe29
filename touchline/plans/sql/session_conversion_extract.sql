SELECT session_id, user_id, channel_name, holder_engagement, closer_engagement, impression_interaction, conv_id,
    revenue, epoch_ms(seen_at) AS event_datetime, epoch_ms(ordered_at) AS conv_datetime
FROM dated_sessions JOIN dated_orders USING (user_id)

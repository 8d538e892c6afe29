SELECT conv_id AS conversion_id, session_id, channel_name AS channel_label, holder_engagement, closer_engagement,
    conv_date, conv_time, event_date, event_time
FROM session_sources JOIN conversions USING (user_id)
WHERE event_date <= conv_date AND event_time <= conv_time

SELECT feed, received_date, len(lags) AS deliveries, len([lag FOR lag IN lags IF lag > 86400]) AS over_one_day,
    lags[(50 * len(lags) + 99) // 100] AS p50_seconds, lags[(95 * len(lags) + 99) // 100] AS p95_seconds,
    lags[-1] AS max_seconds
FROM (
    SELECT feed, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS received_date,
        list_sort(list((floor(epoch(received_at)) - epoch(seen_at))::BIGINT)) AS lags
    FROM (
        SELECT 'session_feed' AS feed, delivery_id, received_at, seen_at FROM timed_session_feed
        UNION SELECT 'conversion_feed', delivery_id, received_at, ordered_at FROM timed_conversion_feed
    )
    GROUP BY 1, 2
)

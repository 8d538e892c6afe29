SELECT channel_name, n AS journeys, seconds[(50 * n + 99) // 100] AS p50_seconds,
    seconds[(90 * n + 99) // 100] AS p90_seconds, list_avg(seconds) AS mean_seconds,
    lengths[(50 * n + 99) // 100] AS p50_sessions, lengths[(90 * n + 99) // 100] AS p90_sessions
FROM (
    SELECT channel_name, count(*) AS n, list_sort(list(date_diff('second', seen_at, ordered_at))) AS seconds,
        list_sort(list(length)) AS lengths
    FROM journeys WHERE place = 1 GROUP BY channel_name
)

SELECT strftime(make_timestamp((quarter - back) * 900000000), '%Y-%m-%d %H:%M:%S') AS window_start,
    count(*) AS requests, count(*) FILTER (status = 206) AS partial,
    count(*) FILTER (coalesce(status, 0) NOT IN (200, 206)) AS failed, failed / requests AS failure_rate
FROM (SELECT *, floor(epoch(received_at) / 900)::BIGINT AS quarter, unnest(range(4)) AS back FROM answers)
GROUP BY 1

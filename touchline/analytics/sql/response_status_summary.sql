SELECT
    CASE
        WHEN response IS NULL THEN 'no_response'
        WHEN status_code IS NULL THEN 'unreadable'
        WHEN status_code IN (200, 206) THEN 'accepted'
        ELSE 'rejected'
    END AS outcome,
    status_code,
    count(*) AS batches,
    count(status_code) FILTER (json_array_length(body, 'partialFailureErrors') > 0) AS with_errors,
    coalesce(sum(len(elements)) FILTER (status_code IS NOT NULL), 0)::BIGINT AS score_rows
FROM answers GROUP BY 1, 2

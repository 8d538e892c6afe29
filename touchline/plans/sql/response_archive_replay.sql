SELECT file_no, (row_number() OVER (PARTITION BY file_no ORDER BY batch_id) - 1)::INT AS position,
    body IS NULL AS is_null, status_code, coalesce(len(elements), 0) AS score_rows,
    coalesce(list_sum([score.ihc FOR score IN elements]), 0) AS ihc_total
FROM (SELECT *, batch_id // 100 - (batch_id % 100 < 0)::INT AS file_no FROM answers)

SELECT conv_id, session_id, if(usable, archived_ihc / total, ihc) AS ihc, if(usable, 'archive', 'fallback') AS origin
FROM (
    SELECT *, sum(archived_ihc) OVER journey AS total, count(archived_ihc) OVER journey = length AND total > 0 AS usable
    FROM credited LEFT JOIN archived USING (conv_id, session_id)
    WINDOW journey AS (PARTITION BY conv_id)
)

SELECT channel_name, count(*) AS pairs, sum(archived_ihc) AS archived_ihc, sum(ihc) AS builtin_ihc,
    avg(abs(archived_ihc - ihc)) AS mean_abs_diff, max(abs(archived_ihc - ihc)) AS max_abs_diff
FROM credited JOIN archived USING (conv_id, session_id) GROUP BY channel_name

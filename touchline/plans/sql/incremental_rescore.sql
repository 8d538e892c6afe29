SELECT conv_id, session_id,
    CASE WHEN earlier.ihc IS NULL THEN 'insert' WHEN later.ihc IS NULL THEN 'delete' ELSE 'update' END AS change,
    earlier.ihc AS old_ihc, later.ihc AS new_ihc
FROM credited AS earlier FULL JOIN merged_credit AS later USING (conv_id, session_id)
WHERE coalesce(abs(earlier.ihc - later.ihc) > 1e-12, true)

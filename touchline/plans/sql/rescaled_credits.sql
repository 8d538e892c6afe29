SELECT batch_id, conversion_id, session_id,
    initializer / nullif(sum(initializer) OVER journey, 0) AS initializer,
    holder / nullif(sum(holder) OVER journey, 0) AS holder,
    closer / nullif(sum(closer) OVER journey, 0) AS closer,
    ihc / nullif(sum(ihc) OVER journey, 0) AS ihc
FROM scores WHERE conversion_id IS NOT NULL
WINDOW journey AS (PARTITION BY conversion_id)

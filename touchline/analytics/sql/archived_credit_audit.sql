SELECT * EXCLUDE (has_repeats),
    CASE
        WHEN journey_sessions = 0 THEN 'no_journey'
        WHEN score_rows = 0 THEN 'unscored'
        WHEN has_repeats THEN 'repeated'
        WHEN missing > 0 OR extra > 0 THEN 'mismatched'
        WHEN batches > 1 THEN 'split'
        WHEN abs(total_ihc - 1) > 0.001 THEN 'bad_total'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT conv_id, count(DISTINCT place) AS journey_sessions, count(batch_id) AS score_rows,
        count(DISTINCT batch_id) AS batches, count(*) FILTER (batch_id IS NULL) AS missing,
        count(*) FILTER (place IS NULL) AS extra, coalesce(sum(ihc), 0) AS total_ihc,
        count(scored.session_id) > count(DISTINCT scored.session_id) AS has_repeats
    FROM journeys FULL JOIN (SELECT *, conversion_id AS conv_id FROM scores) AS scored USING (conv_id, session_id)
    WHERE conv_id IS NOT NULL GROUP BY conv_id
)

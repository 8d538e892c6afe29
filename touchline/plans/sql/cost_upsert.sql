SELECT merged.session_id, merged.cost, stored.cost AS previous_cost,
    CASE
        WHEN stored.session_id IS NULL THEN 'inserted'
        WHEN merged.cost IS DISTINCT FROM stored.cost THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged_costs AS merged LEFT JOIN session_costs AS stored ON merged.session_id = stored.session_id

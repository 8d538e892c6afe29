WITH counted AS (
    SELECT 'session_sources' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (FROM session_sources UNION ALL SELECT * EXCLUDE (delivery_id, received_at) FROM session_feed)
    UNION ALL BY NAME
    SELECT 'conversions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (FROM conversions UNION ALL SELECT * EXCLUDE (delivery_id, received_at) FROM conversion_feed)
    UNION ALL BY NAME
    SELECT 'session_costs' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT session_id FROM session_costs UNION ALL SELECT session_id FROM cost_feed)
), repeats AS (
    SELECT table_name, count(*) AS copies
    FROM (
        SELECT 'session_sources' AS table_name, session_id AS row_key FROM session_sources
        UNION ALL SELECT 'session_sources', session_id FROM session_feed
        UNION ALL SELECT 'conversions', conv_id FROM conversions
        UNION ALL SELECT 'conversions', conv_id FROM conversion_feed
        UNION ALL SELECT 'session_costs', session_id FROM session_costs
        UNION ALL SELECT 'session_costs', session_id FROM cost_feed
    )
    GROUP BY table_name, row_key HAVING count(row_key) > 1
)
SELECT table_name, 'not_null' AS rule, column_name, row_count - non_null AS violations
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null)
UNION ALL
SELECT table_name, unnest(['duplicate_keys', 'surplus_rows']), if(table_name = 'conversions', 'conv_id', 'session_id'),
    unnest([count(copies), coalesce(sum(copies - 1), 0)::BIGINT])
FROM counted LEFT JOIN repeats USING (table_name) GROUP BY table_name

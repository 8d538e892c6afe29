WITH counted AS (
    SELECT 'session_sources' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM session_sources
    UNION ALL BY NAME
    SELECT 'conversions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM conversions
    UNION ALL BY NAME
    SELECT 'session_costs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM session_costs
    UNION ALL BY NAME
    SELECT 'scorer_responses' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM scorer_responses
    UNION ALL BY NAME
    SELECT 'session_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM session_feed
    UNION ALL BY NAME
    SELECT 'conversion_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM conversion_feed
    UNION ALL BY NAME
    SELECT 'cost_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM cost_feed
)
SELECT table_name, column_name,
    CASE
        WHEN column_name IN ('holder_engagement', 'closer_engagement', 'impression_interaction') THEN 'int'
        WHEN column_name IN ('batch_id', 'delivery_id') THEN 'bigint'
        WHEN column_name IN ('revenue', 'cost') THEN 'double'
        WHEN column_name = 'received_at' THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    non_null, row_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null)

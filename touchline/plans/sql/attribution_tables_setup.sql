WITH tables(table_name, columns, row_count) AS (
    VALUES
        ('session_sources', ['session_id string', 'user_id string', 'event_date string', 'event_time string',
            'channel_name string', 'holder_engagement int', 'closer_engagement int', 'impression_interaction int'],
            (SELECT count(*) FROM session_sources)),
        ('conversions', ['conv_id string', 'user_id string', 'conv_date string', 'conv_time string', 'revenue double'],
            (SELECT count(*) FROM conversions)),
        ('session_costs', ['session_id string', 'cost double'], (SELECT count(*) FROM session_costs)),
        ('attribution_customer_journey', ['conv_id string', 'session_id string', 'ihc double'], 0),
        ('channel_reporting',
            ['channel_name string', 'date string', 'cost double', 'ihc double', 'ihc_revenue double'], 0)
)
SELECT table_name, split_part(declared, ' ', 1) AS column_name, split_part(declared, ' ', 2) AS data_type, row_count
FROM (SELECT *, unnest(columns) AS declared FROM tables)

-- Relations that the statements in the sql folders build on.
WITH
-- A date and time are valid if they survive a round trip through a timestamp.
dated_sessions AS (
    SELECT *,
        if(strftime(try_strptime(event_date, '%Y-%m-%d'), '%Y-%m-%d') = event_date,
            try_strptime(event_date, '%Y-%m-%d')::DATE, NULL) AS day,
        if(regexp_full_match(event_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
            day + try_cast(event_time AS TIME), NULL) AS seen_at
    FROM session_sources
),
dated_orders AS (
    SELECT *,
        if(strftime(try_strptime(conv_date, '%Y-%m-%d'), '%Y-%m-%d') = conv_date
            AND regexp_full_match(conv_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
            try_cast(conv_date || ' ' || conv_time AS TIMESTAMP), NULL) AS ordered_at
    FROM conversions
),
visits AS (SELECT * FROM dated_sessions WHERE seen_at IS NOT NULL),
purchases AS (SELECT * FROM dated_orders WHERE ordered_at IS NOT NULL),

-- Journeys and the built-in rule.
journeys AS (
    SELECT *,
        row_number() OVER (PARTITION BY conv_id ORDER BY seen_at, session_id) AS place,
        count(*) OVER (PARTITION BY conv_id) AS length
    FROM visits JOIN purchases USING (user_id)
    WHERE seen_at <= ordered_at
),
journey_records AS (
    SELECT session_id, channel_name AS channel_label, holder_engagement, closer_engagement, impression_interaction,
        conv_id AS conversion_id, (seen_at = ordered_at)::INT AS conversion,
        strftime(seen_at, '%Y-%m-%d %H:%M:%S') AS timestamp
    FROM journeys
),
credited AS (
    SELECT *, (initializer + holder + closer) / 3 AS ihc
    FROM (
        SELECT *,
            (place = 1)::DOUBLE AS initializer,
            coalesce((holder_engagement = 1)::INT
                / nullif(sum((holder_engagement = 1)::INT) OVER (PARTITION BY conv_id), 0), 1 / length) AS holder,
            (row_number() OVER (PARTITION BY conv_id ORDER BY closer_engagement = 1 DESC, place DESC) = 1)::DOUBLE
                AS closer
        FROM journeys
    )
),
billed AS (
    SELECT dated_sessions.*, coalesce(cost, 0) AS cost FROM dated_sessions JOIN session_costs USING (session_id)
),
channel_costs AS (SELECT channel_name, event_date AS date, sum(cost) AS cost FROM billed GROUP BY ALL),
rule_totals AS (
    SELECT * FROM channel_costs FULL JOIN (
        SELECT channel_name, event_date AS date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
        FROM credited GROUP BY ALL
    ) USING (channel_name, date)
),

-- The outside scorer's archived answers.
answers AS (
    SELECT *,
        if(json_type(body, 'statusCode') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> 'statusCode' AS INT), NULL)
            AS status_code,
        if(json_type(body, 'statusCode') = 'VARCHAR', NULL, try_cast(body ->> 'statusCode' AS DOUBLE)) AS status,
        from_json(body -> 'value', '[{"conversion_id": "VARCHAR", "session_id": "VARCHAR",
            "initializer": "DOUBLE", "holder": "DOUBLE", "closer": "DOUBLE", "ihc": "DOUBLE"}]') AS elements
    FROM (
        SELECT *, if(json_type(try_cast(response AS JSON)) = 'OBJECT', try_cast(response AS JSON), NULL) AS body
        FROM scorer_responses
    )
),
scores AS (SELECT batch_id, unnest(elements, recursive := true) FROM answers WHERE status IN (200, 206)),
archived AS (
    SELECT conversion_id AS conv_id, session_id, first(ihc ORDER BY batch_id DESC, ihc DESC) AS archived_ihc,
        max(batch_id) AS newest_batch, count(*) AS times_scored
    FROM scores WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
    GROUP BY ALL
),
scored_sessions AS (
    SELECT dated_sessions.*, billed.cost, credit.ihc, credit.ihc_revenue
    FROM dated_sessions
    LEFT JOIN billed USING (session_id)
    LEFT JOIN (
        SELECT session_id, sum(coalesce(ihc, 0)) AS ihc, sum(coalesce(ihc, 0) * revenue) AS ihc_revenue
        FROM scores LEFT JOIN conversions ON conversion_id = conv_id GROUP BY ALL
    ) AS credit USING (session_id)
),
archive_totals AS (
    SELECT channel_name, event_date AS date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
    FROM scored_sessions WHERE cost IS NOT NULL OR ihc IS NOT NULL GROUP BY ALL
),

-- The feeds, and the tables and credit after merging them.
timed_session_feed AS (
    SELECT *, try_strptime(event_date || ' ' || event_time, '%Y-%m-%d %H:%M:%S') AS seen_at FROM session_feed
    WHERE strftime(seen_at, '%Y-%m-%d') = event_date AND strftime(seen_at, '%H:%M:%S') = event_time
),
timed_conversion_feed AS (
    SELECT *, try_strptime(conv_date || ' ' || conv_time, '%Y-%m-%d %H:%M:%S') AS ordered_at FROM conversion_feed
    WHERE strftime(ordered_at, '%Y-%m-%d') = conv_date AND strftime(ordered_at, '%H:%M:%S') = conv_time
),
fed_sessions AS (
    SELECT * FROM timed_session_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
fed_orders AS (
    SELECT * FROM timed_conversion_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
fed_costs AS (
    SELECT * FROM cost_feed WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged_sessions AS (
    SELECT * FROM dated_sessions ANTI JOIN fed_sessions USING (session_id) UNION ALL BY NAME SELECT * FROM fed_sessions
),
merged_orders AS (
    SELECT * FROM dated_orders ANTI JOIN fed_orders USING (conv_id) UNION ALL BY NAME SELECT * FROM fed_orders
),
merged_costs AS (
    SELECT * FROM session_costs ANTI JOIN fed_costs USING (session_id) UNION ALL BY NAME SELECT * FROM fed_costs
),
merged_credit AS (
    SELECT conv_id, session_id, channel_name, event_date, revenue, (
        (row_number() OVER (journey ORDER BY seen_at, session_id) = 1)::INT
        + coalesce((holder_engagement = 1)::INT / nullif(sum((holder_engagement = 1)::INT) OVER journey, 0),
            1 / count(*) OVER journey)
        + (row_number() OVER (journey ORDER BY closer_engagement = 1 DESC, seen_at DESC, session_id DESC) = 1)::INT
    ) / 3 AS ihc
    FROM merged_sessions JOIN merged_orders USING (user_id)
    WHERE seen_at <= ordered_at
    WINDOW journey AS (PARTITION BY conv_id)
),
merged_totals AS (
    SELECT * FROM (
        SELECT channel_name, event_date AS date, sum(coalesce(cost, 0)) AS cost
        FROM merged_sessions JOIN merged_costs USING (session_id) GROUP BY ALL
    ) FULL JOIN (
        SELECT channel_name, event_date AS date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
        FROM merged_credit GROUP BY ALL
    ) USING (channel_name, date)
)

WITH steps AS (
    SELECT * FROM journeys
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY conv_id ORDER BY place)
), paths AS (
    SELECT conv_id, revenue, list(channel_name ORDER BY place) AS path FROM steps GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, len(path), min(conv_id)))::INT AS rank, path, count(*) AS journeys,
    sum(revenue) AS revenue
FROM paths GROUP BY path QUALIFY rank <= 100

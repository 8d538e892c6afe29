-- Each level holds the earliest place at which a pattern of that length ends in a journey.
WITH ones AS (
    SELECT conv_id, channel_name, [channel_name] AS pattern, min(place) AS place FROM journeys GROUP BY ALL
), twos AS (
    SELECT tried.conv_id, list_append(pattern, tried.channel_name) AS pattern, journeys.place
    FROM (SELECT a.* REPLACE (b.channel_name AS channel_name) FROM ones AS a JOIN ones AS b USING (conv_id)) AS tried
    ASOF JOIN journeys ON tried.conv_id = journeys.conv_id AND tried.channel_name = journeys.channel_name
        AND tried.place < journeys.place
), threes AS (
    SELECT tried.conv_id, list_append(pattern, tried.channel_name) AS pattern, journeys.place
    FROM (SELECT twos.*, channel_name FROM twos JOIN ones USING (conv_id)) AS tried
    ASOF JOIN journeys ON tried.conv_id = journeys.conv_id AND tried.channel_name = journeys.channel_name
        AND tried.place < journeys.place
), fours AS (
    SELECT list_append(pattern, channel_name) AS pattern
    FROM threes JOIN (SELECT conv_id, channel_name, max(place) AS last_place FROM journeys GROUP BY ALL) USING (conv_id)
    WHERE last_place > place
), total AS (SELECT count(DISTINCT conv_id) AS n FROM journeys)
SELECT pattern, count(*) AS journeys, count(*) / (SELECT n FROM total) AS support
FROM (SELECT pattern FROM twos UNION ALL SELECT pattern FROM threes UNION ALL SELECT pattern FROM fours)
GROUP BY pattern HAVING count(*) >= 5 AND count(*) * 100 >= (SELECT n FROM total)

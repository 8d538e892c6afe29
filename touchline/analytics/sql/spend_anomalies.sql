WITH daily AS (
    SELECT channel_name, day, round_even(sum(cost) * 100, 0) AS cents FROM billed WHERE day IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT today.channel_name, today.day, today.cents, median(past.cents) AS usual, mad(past.cents) AS spread
    FROM daily AS today JOIN daily AS past
        ON today.channel_name = past.channel_name AND today.day - past.day BETWEEN 1 AND 28
    GROUP BY 1, 2, 3 HAVING count(*) >= 7
)
SELECT channel_name, strftime(day, '%Y-%m-%d') AS date, cents / 100 AS cost, usual / 100 AS median_cost,
    spread / 100 AS mad, if(cents > usual, 'high', 'low') AS direction
FROM compared WHERE spread > 0 AND abs(cents - usual) > 5 * spread

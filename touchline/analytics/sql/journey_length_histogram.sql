WITH lengths AS (SELECT length FROM journeys WHERE place = 1),
span AS (
    SELECT min(length) - if(min(length) = max(length), 0.5, 0) AS low,
        max(length) + if(min(length) = max(length), 0.5, 0) AS high
    FROM lengths HAVING count(*) > 0
), bins AS (
    SELECT bin, low + (high - low) * 0.1 * bin AS lo, low + (high - low) * 0.1 * (bin + 1) AS hi
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM span)
)
SELECT bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
    (SELECT count(*) FROM lengths WHERE length >= bins.lo AND (length < bins.hi OR bin = 9)) AS frequency
FROM bins

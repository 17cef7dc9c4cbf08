WITH live AS (
    SELECT storecode, strptime(date, '%Y%m%d')::DATE AS date, coalesce(totalamount, 0) AS amount
    FROM pos_checks WHERE date >= '20240101' AND isdelete IS DISTINCT FROM '1'
), stores AS (
    SELECT storecode, min(date) AS first FROM live GROUP BY storecode
), days AS (
    SELECT storecode, first, unnest(generate_series(first, (SELECT max(date) FROM live), INTERVAL 1 DAY))::DATE AS date
    FROM stores
), filled AS (
    SELECT d.storecode, d.first, d.date, count(l.date) AS checks, coalesce(sum(l.amount), 0) AS takings
    FROM days d LEFT JOIN live l ON l.storecode = d.storecode AND l.date = d.date GROUP BY ALL
), judged AS (
    SELECT a.storecode, a.date, a.checks, a.takings, median(b.takings::DOUBLE) AS usual
    FROM filled a JOIN filled b ON b.storecode = a.storecode
         AND a.date - b.date IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE a.date - a.first >= 56 GROUP BY ALL
)
SELECT storecode, date, checks, takings, usual, takings / usual AS ratio
FROM judged WHERE usual > 0 AND (takings * 2 <= usual OR takings >= usual * 2)

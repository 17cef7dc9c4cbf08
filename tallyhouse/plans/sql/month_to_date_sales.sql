WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
daily AS (
    SELECT storecode, date, CAST(COALESCE(sum(totalamount), 0) AS DECIMAL(38,2)) AS totalamount
    FROM live GROUP BY storecode, date
)
SELECT a.storecode, a.date, a.totalamount,
       (SELECT CAST(sum(b.totalamount) AS DECIMAL(38,2)) FROM daily b
        WHERE b.storecode = a.storecode
          AND b.date BETWEEN CAST(date_trunc('month', a.date) AS DATE) AND a.date) AS mtd
FROM daily a

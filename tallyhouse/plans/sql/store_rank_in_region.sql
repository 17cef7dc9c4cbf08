WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
takings AS (
    SELECT city, month, storecode,
           CAST(COALESCE(sum(totalamount), 0) AS DECIMAL(38,2)) AS totalamount
    FROM live WHERE city IS NOT NULL GROUP BY city, month, storecode
)
SELECT a.city, a.month, a.storecode, a.totalamount,
       CAST(1 + (SELECT count(*) FROM takings b
                 WHERE b.city = a.city AND b.month = a.month
                   AND b.totalamount > a.totalamount) AS INTEGER) AS rank
FROM takings a

WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT city, date, count(*) AS checks, count(DISTINCT storecode) AS stores,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount
FROM live GROUP BY city, date

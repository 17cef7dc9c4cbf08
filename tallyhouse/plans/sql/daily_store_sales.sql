WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, date, count(*) AS checks, CAST(sum(guest) AS BIGINT) AS guests,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount,
       CAST(sum(totalwithoutvat) AS DECIMAL(38,2)) AS totalwithoutvat
FROM live GROUP BY storecode, date

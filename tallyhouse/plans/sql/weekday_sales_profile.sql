WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, rtrim(weekday) AS weekday, count(DISTINCT date) AS days,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount,
       CAST(sum(totalamount) AS DOUBLE) / count(DISTINCT date) AS avg_daily
FROM live GROUP BY storecode, rtrim(weekday)

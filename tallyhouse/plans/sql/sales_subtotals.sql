WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT CASE grouping(city, storecode, month)
           WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' WHEN 2 THEN 'region_month'
           WHEN 3 THEN 'region' WHEN 6 THEN 'month' ELSE 'total' END AS level,
       city, storecode, month, count(*) AS checks, CAST(sum(guest) AS BIGINT) AS guests,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount
FROM live
GROUP BY GROUPING SETS ((city, storecode, month), (city, storecode), (city, month), (city), (month), ())
HAVING count(*) > 0

WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month,
       CAST(sum(itemdiscountbyprice) AS DECIMAL(38,2)) AS itemdiscount,
       CAST(sum(billdiscountbyprice) AS DECIMAL(38,2)) AS billdiscount,
       CAST(sum(totalbyprice) AS DECIMAL(38,2)) AS totalbyprice,
       CAST(COALESCE(sum(itemdiscountbyprice), 0) + COALESCE(sum(billdiscountbyprice), 0) AS DOUBLE)
         / NULLIF(CAST(sum(totalbyprice) AS DOUBLE), 0) AS ratio
FROM live GROUP BY storecode, month

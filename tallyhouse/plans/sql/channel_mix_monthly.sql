WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month, orderbyfirstturn, count(*) AS checks,
       count(*) / sum(count(*)) OVER (PARTITION BY storecode, month) AS share
FROM live GROUP BY storecode, month, orderbyfirstturn

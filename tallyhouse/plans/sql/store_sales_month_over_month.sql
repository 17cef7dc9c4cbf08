WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
takings AS (
    SELECT storecode, month, CAST(COALESCE(sum(totalamount), 0) AS DECIMAL(38,2)) AS totalamount
    FROM live GROUP BY storecode, month
)
SELECT a.storecode, a.month, a.totalamount, p.totalamount AS prev_totalamount,
       CAST(a.totalamount - p.totalamount AS DOUBLE) / NULLIF(CAST(p.totalamount AS DOUBLE), 0) AS change
FROM takings a
LEFT JOIN takings p
  ON p.storecode = a.storecode AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)

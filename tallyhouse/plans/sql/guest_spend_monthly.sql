WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month, CAST(sum(guest) AS BIGINT) AS guests,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount,
       CAST(sum(totalamount) AS DOUBLE) / NULLIF(sum(guest), 0) AS spend_per_guest
FROM live GROUP BY storecode, month

WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month, nationality, count(*) AS checks, CAST(sum(guest) AS BIGINT) AS guests
FROM live GROUP BY storecode, month, nationality

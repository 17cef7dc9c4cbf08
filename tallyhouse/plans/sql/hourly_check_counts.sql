WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, CAST(left(tablestarttime, 2) AS INTEGER) AS hour, count(*) AS checks,
       CAST(sum(guest) AS BIGINT) AS guests
FROM live
WHERE regexp_full_match(tablestarttime, '([01][0-9]|2[0-3])[0-5][0-9]')
GROUP BY storecode, CAST(left(tablestarttime, 2) AS INTEGER)

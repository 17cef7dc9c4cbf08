WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month,
       CAST(sum(vouchersale) AS DECIMAL(38,2)) AS vouchersale,
       CAST(sum(totalwithoutvat) AS DECIMAL(38,2)) AS totalwithoutvat,
       CAST(sum(vouchersale) AS DOUBLE) / NULLIF(CAST(sum(totalwithoutvat) AS DOUBLE), 0) AS share
FROM live GROUP BY storecode, month

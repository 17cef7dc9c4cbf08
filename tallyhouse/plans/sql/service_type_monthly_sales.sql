WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT servicetype, month, count(*) AS checks, CAST(sum(guest) AS BIGINT) AS guests,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount,
       -- exact halves-away-from-zero rounding on whole cents (totals are never negative here)
       CAST(CAST((2 * CAST(sum(totalamount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_check
FROM live GROUP BY servicetype, month

WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
takings AS (
    SELECT city, month, storecode,
           CAST(COALESCE(sum(totalamount), 0) AS DECIMAL(38,2)) AS totalamount
    FROM live WHERE city IS NOT NULL GROUP BY city, month, storecode
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, month
                                 ORDER BY totalamount DESC, storecode ASC) AS rank
    FROM takings
)
SELECT city, month, CAST(rank AS INTEGER) AS rank, storecode, totalamount
FROM ranked WHERE rank <= 5

WITH monthly AS (
    SELECT CAST(date_trunc('month', strptime(date, '%Y%m%d')) AS DATE) AS month, itemcode,
           CAST(sum(qty) AS BIGINT) AS qty,
           CAST(COALESCE(sum(totalbyprice), 0) AS DECIMAL(38,2)) AS revenue
    FROM check_lines
    WHERE itemcode IS NOT NULL AND date >= '20240101'
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, itemcode ASC) AS rank
    FROM monthly
)
SELECT month, CAST(rank AS INTEGER) AS rank, itemcode, qty, revenue FROM ranked WHERE rank <= 20

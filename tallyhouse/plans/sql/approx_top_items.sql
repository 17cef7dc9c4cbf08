-- Exact line counts; the twenty largest per month, ties by item code.
WITH counted AS (
    SELECT CAST(date_trunc('month', strptime(date, '%Y%m%d')) AS DATE) AS month, itemcode,
           count(*) AS lines
    FROM check_lines
    WHERE itemcode IS NOT NULL AND date >= '20240101'
    GROUP BY 1, 2
)
SELECT month, itemcode, lines FROM counted
QUALIFY row_number() OVER (PARTITION BY month ORDER BY lines DESC, itemcode ASC) <= 20

WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
checks AS (SELECT storecode, month, count(*) AS checks FROM live GROUP BY 1, 2),
responses AS (
    SELECT l.storecode, l.month, count(DISTINCT fb.response_id) AS responses
    FROM live l JOIN feedback fb ON fb.order_ref = l.feedback_id
    GROUP BY 1, 2
)
SELECT c.storecode, c.month, c.checks, COALESCE(r.responses, 0) AS responses,
       COALESCE(r.responses, 0) / c.checks AS rate
FROM checks c LEFT JOIN responses r ON r.storecode = c.storecode AND r.month = c.month

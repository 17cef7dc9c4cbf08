WITH fact AS (--include sales_fact
),
responses AS (
    SELECT DISTINCT response_id, order_ref FROM feedback WHERE order_ref IS NOT NULL
)
SELECT r.response_id, r.order_ref, count(f.id) AS checks,
       CAST(sum(f.totalamount) AS DECIMAL(38,2)) AS totalamount
FROM responses r LEFT JOIN fact f ON f.feedback_id = r.order_ref
GROUP BY r.response_id, r.order_ref

WITH live AS (
    SELECT * FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
linked AS (
    SELECT DISTINCT l.nationality, fb.response_id, TRY_CAST(fb.rating AS DOUBLE) AS rating
    FROM live l JOIN feedback fb ON fb.order_ref = l.feedback_id
)
SELECT nationality, count(DISTINCT response_id) AS responses, avg(rating) AS avg_rating
FROM linked GROUP BY nationality

WITH responses AS (--include feedback_dedup
)
SELECT store_code, CAST(date_trunc('month', "date" + INTERVAL 7 HOUR) AS DATE) AS month,
       count(*) AS responses, count(rating) AS rated,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       count(*) FILTER (WHERE CAST(rating AS DOUBLE) <= 2) AS low
FROM responses
WHERE status = 'Completed' AND lower(channel) = 'dine-in'
  AND "date" + INTERVAL 7 HOUR >= TIMESTAMP '2023-09-01 00:00:00'
  AND store_code IS NOT NULL
GROUP BY 1, 2

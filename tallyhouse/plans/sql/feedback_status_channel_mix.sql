WITH responses AS (--include feedback_dedup
)
SELECT CAST(date_trunc('month', "date" + INTERVAL 7 HOUR) AS DATE) AS month, status, channel,
       count(*) AS responses
FROM responses GROUP BY 1, 2, 3

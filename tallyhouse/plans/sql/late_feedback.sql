WITH responses AS (--include feedback_dedup
)
SELECT response_id, store_code, "date", received_at,
       CAST(floor((epoch_us(received_at) - epoch_us("date")) / 86400000000) AS INTEGER) AS lag_days
FROM responses
WHERE received_at >= "date" + INTERVAL 7 DAY

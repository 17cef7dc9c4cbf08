-- Final state of the hourly counts: responses landed within 48 hours, each once.
WITH responses AS (
    SELECT * FROM feedback
    WHERE received_at <= "date" + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY response_id) = 1
)
SELECT store_code, date_trunc('hour', "date" + INTERVAL 7 HOUR) AS hour_start,
       count(*) AS responses, count(rating) AS rated
FROM responses
GROUP BY 1, 2

SELECT * FROM feedback
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY response_id) = 1

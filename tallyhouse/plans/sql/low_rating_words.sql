WITH rated AS (
    SELECT response_id, any_value(comment) AS comment, any_value(TRY_CAST(rating AS DOUBLE)) <= 2 AS low
    FROM feedback
    WHERE comment IS NOT NULL AND TRY_CAST(rating AS DOUBLE) IS NOT NULL
    GROUP BY response_id
), words AS (
    SELECT DISTINCT response_id, low, lower(unnest(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*'))) AS word
    FROM rated
)
SELECT word, count(*) AS responses, count(*) FILTER (low) AS low,
       count(*) FILTER (low) / count(*)
         / NULLIF((SELECT count(*) FILTER (low) / count(*) FROM rated), 0) AS lift
FROM words GROUP BY word

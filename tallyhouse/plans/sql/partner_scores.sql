-- Groups on the raw partner code; the output code is cleaned afterwards.
WITH kept AS (
    SELECT CAST(month("date" + INTERVAL 7 HOUR) AS VARCHAR) AS result_month,
           CAST(year("date" + INTERVAL 7 HOUR) AS VARCHAR) AS result_year,
           store_code, partner_code, rating, CAST(rating AS DECIMAL(5,2)) AS r
    FROM feedback
    WHERE status = 'Completed' AND lower(channel) = 'dine-in'
      AND "date" + INTERVAL 7 HOUR >= TIMESTAMP '2023-09-01 00:00:00'
),
grouped AS (
    SELECT result_month, result_year, store_code, partner_code AS raw_partner,
           -- mean rounded once, halves up: exact integer arithmetic on hundredths
           CAST(((2 * CAST(sum(r) * 100 AS HUGEINT) + count(r)) // NULLIF(2 * count(r), 0)) / 100.0
                AS DECIMAL(5,2)) AS p_score,
           count(*) FILTER (WHERE rating = '5') AS five_star,
           count(*) FILTER (WHERE rating = '4') AS four_star,
           count(*) FILTER (WHERE rating = '3') AS three_star,
           count(*) FILTER (WHERE rating = '2') AS two_star,
           count(*) FILTER (WHERE rating = '1') AS one_star
    FROM kept
    GROUP BY result_month, result_year, store_code, partner_code
)
SELECT result_month, result_year, store_code,
       COALESCE(trim(raw_partner), 'Unknown') AS partner_code,
       p_score, five_star, four_star, three_star, two_star, one_star
FROM grouped

WITH scores AS (--include partner_scores
)
SELECT result_month, result_year, store_code, partner_code, count(*) AS n
FROM scores
GROUP BY result_month, result_year, store_code, partner_code
HAVING count(*) > 1

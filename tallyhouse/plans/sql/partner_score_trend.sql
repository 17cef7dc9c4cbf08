WITH scores AS (
    SELECT store_code, partner_code,
           make_date(CAST(result_year AS INTEGER), CAST(result_month AS INTEGER), 1) AS month,
           p_score
    FROM (--include partner_scores_merged_partners
    ) m
)
SELECT a.store_code, a.partner_code, a.month, a.p_score, p.p_score AS prev_p_score,
       CAST(a.p_score - p.p_score AS DECIMAL(6,2)) AS delta
FROM scores a
LEFT JOIN scores p
  ON p.store_code = a.store_code AND p.partner_code = a.partner_code
 AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)

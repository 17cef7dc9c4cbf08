WITH rated AS (
    SELECT make_date(CAST(result_year AS INTEGER), CAST(result_month AS INTEGER), 1) AS month,
           store_code, partner_code, p_score,
           five_star + four_star + three_star + two_star + one_star AS ratings
    FROM (--include partner_scores_merged_partners
    ) m
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY p_score DESC NULLS LAST,
                                 ratings DESC, store_code ASC, partner_code ASC) AS rank
    FROM rated WHERE ratings >= 5
)
SELECT month, CAST(rank AS INTEGER) AS rank, store_code, partner_code, p_score,
       CAST(ratings AS BIGINT) AS ratings
FROM ranked WHERE rank <= 10

WITH fact AS (--include sales_fact
)
SELECT storecode, date, count(*) AS checks,
       count(*) FILTER (WHERE isdelete = '1') AS deleted,
       (count(*) FILTER (WHERE isdelete = '1')) / count(*) AS rate
FROM fact GROUP BY storecode, date

-- Exact distinct order numbers per store and business month.
SELECT storecode, CAST(date_trunc('month', strptime(date, '%Y%m%d')) AS DATE) AS month,
       count(DISTINCT orderno) AS orders
FROM pos_checks
WHERE date >= '20240101' AND orderno IS NOT NULL
GROUP BY 1, 2

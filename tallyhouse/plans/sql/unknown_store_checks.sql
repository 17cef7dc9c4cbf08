SELECT storecode, count(*) AS checks,
       CAST(min(strptime(date, '%Y%m%d')) AS DATE) AS first_date,
       CAST(max(strptime(date, '%Y%m%d')) AS DATE) AS last_date
FROM pos_checks
WHERE storecode NOT IN (SELECT storecode FROM stores)
GROUP BY storecode

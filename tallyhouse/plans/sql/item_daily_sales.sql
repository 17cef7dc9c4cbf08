SELECT storecode, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, itemcode,
       count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(totalbyprice) AS DECIMAL(38,2)) AS revenue
FROM check_lines
WHERE itemcode IS NOT NULL
GROUP BY 1, 2, 3

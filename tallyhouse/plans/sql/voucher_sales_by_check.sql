SELECT storecode, date, checkno, orderno,
       CAST(sum(totalwithoutvat) AS DECIMAL(18,2)) AS vouchersale
FROM check_lines
WHERE itemcode LIKE '9988%'
GROUP BY storecode, date, checkno, orderno
